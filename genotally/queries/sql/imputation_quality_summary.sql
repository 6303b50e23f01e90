-- uses: info_numbers
SELECT
    coalesce(cohort, '*') AS cohort,
    coalesce(band, '*') AS maf_band,
    count(*) AS n_variants,
    count(r2) AS n_with_r2,
    count(*) FILTER (r2 >= 0.8) AS n_well_imputed,
    avg(r2) AS mean_r2
FROM (
    SELECT
        *,
        CASE WHEN maf IS NULL THEN 'unknown' WHEN maf < 0.01 THEN 'rare' WHEN maf < 0.05 THEN 'low'
            ELSE 'common' END AS band
    FROM info_numbers
)
GROUP BY CUBE (cohort, band)
