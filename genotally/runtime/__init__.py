"""Cluster runtime utilities: shared storage, checkpoints, broadcasts and Arrow batches."""
