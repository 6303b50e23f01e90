"""End-to-end jobs that read input paths and publish an output directory."""
