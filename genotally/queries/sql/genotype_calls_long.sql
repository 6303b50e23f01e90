SELECT record_id, cohort, variant_id, fid, iid, alt_count
FROM (
    SELECT record_id, cohort, chrom, variant_id, unnest(range(len(gt))) AS sample_idx,
        unnest(gt)::INTEGER AS alt_count
    FROM genotypes
)
JOIN shard_samples USING (cohort, chrom, sample_idx)
WHERE alt_count IS DISTINCT FROM 0
