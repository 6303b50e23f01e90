-- uses: tagged_rows
SELECT
    cohort,
    chrom,
    pos,
    count(*) FILTER (NOT imputed) AS n_typed,
    count(*) FILTER (imputed) AS n_imputed,
    count(*) FILTER (imputed IS NULL) AS n_classless,
    if(n_imputed > n_typed, 'imputed', 'typed') AS winner
FROM tagged_rows
GROUP BY cohort, chrom, pos
HAVING n_typed > 0 AND n_imputed > 0
