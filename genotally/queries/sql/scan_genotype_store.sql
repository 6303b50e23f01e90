-- uses: tagged_rows
SELECT
    record_id, cohort, chrom, pos, variant_id, ref_allele, alt_allele, filter_status, info, calls,
    list_count(ds)::INTEGER AS n_dosages,
    n_samples
FROM tagged_rows
JOIN (SELECT cohort, chrom, count(*)::INTEGER AS n_samples FROM shard_samples GROUP BY ALL)
    USING (cohort, chrom)
WHERE autosomal AND cohort IN ('ALD', 'KEL')
