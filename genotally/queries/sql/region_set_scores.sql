-- uses: effect_counts, usable_regions
SELECT cohort, list_name, fid, iid, region_set, count(*) AS n_weights, sum(term) AS score_sum
FROM effect_counts
JOIN (
    SELECT DISTINCT record_id, region_set FROM genotypes JOIN usable_regions USING (chrom)
    WHERE pos BETWEEN start_pos AND end_pos
) USING (record_id)
GROUP BY ALL
