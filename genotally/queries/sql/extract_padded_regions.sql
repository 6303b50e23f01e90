-- uses: usable_regions
SELECT
    record_id,
    cohort,
    chrom,
    pos,
    variant_id,
    min(CASE WHEN pos < start_pos THEN start_pos - pos
        WHEN pos > end_pos THEN pos - end_pos ELSE 0 END)
        AS distance,
    count(DISTINCT (start_pos, end_pos)) AS n_regions
FROM genotypes JOIN usable_regions USING (chrom)
WHERE start_pos <= pos + 50 AND end_pos >= pos - 50
GROUP BY ALL
