-- Every person's call and dosage on every row of their cohort.
-- uses: persons
SELECT g.record_id, g.cohort, p.fid, p.iid, cell.alt_copies, cell.dosage
FROM genotypes g
JOIN persons p USING (cohort)
LEFT JOIN shard_samples s USING (cohort, chrom, fid, iid)
LEFT JOIN (
    SELECT
        record_id,
        unnest(range(len(gt))) AS sample_idx,
        unnest(gt)::INTEGER AS alt_copies,
        unnest(ds)::DOUBLE AS dosage
    FROM genotypes
) cell USING (record_id, sample_idx)
