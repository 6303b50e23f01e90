SELECT DISTINCT cohort FROM shard_samples
