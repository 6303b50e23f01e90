-- uses: sliced_rows
WITH slices AS (
    SELECT cohort, chrom, count(*) AS n_variants, min(pos) AS min_pos, max(pos) AS max_pos
    FROM sliced_rows
    GROUP BY ALL
),
lists AS (
    SELECT cohort, chrom, list([fid, iid] ORDER BY sample_idx) AS names
    FROM shard_samples GROUP BY ALL
)
SELECT
    cohort,
    chrom,
    (row_number() OVER merge_order)::INTEGER AS shard_rank,
    n_variants,
    min_pos,
    max_pos,
    coalesce(len(names), 0) AS n_samples,
    names IS NOT DISTINCT FROM first(names) OVER merge_order AS same_samples
FROM slices LEFT JOIN lists USING (cohort, chrom)
WINDOW merge_order AS (PARTITION BY cohort ORDER BY chrom::INTEGER)
