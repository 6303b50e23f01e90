SELECT DISTINCT cohort, fid, iid FROM shard_samples
