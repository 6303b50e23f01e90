-- uses: tagged_rows, usable_regions
WITH reached AS (
    SELECT
        *,
        max(end_pos) OVER (
            PARTITION BY region_set, chrom ORDER BY start_pos
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS reach
    FROM usable_regions
),
grouped AS (
    SELECT
        *,
        max(if(reach >= start_pos, NULL, start_pos))
            OVER (PARTITION BY region_set, chrom ORDER BY start_pos) AS block_start
    FROM reached
),
blocks AS (
    SELECT region_set, chrom, block_start AS start_pos, max(end_pos) AS end_pos, count(*)
        AS n_regions
    FROM grouped
    GROUP BY region_set, chrom, block_start
)
SELECT b.*, count(DISTINCT pos) AS n_sites, count(DISTINCT cohort) AS n_cohorts
FROM blocks b
LEFT JOIN (SELECT cohort, chrom, pos FROM tagged_rows WHERE passes) g
    ON g.chrom = b.chrom AND pos BETWEEN start_pos AND end_pos
GROUP BY ALL
