-- uses: tagged_rows
WITH judged AS (
    SELECT
        cohort,
        variant_id,
        imputed = (avg(imputed::INTEGER) OVER (PARTITION BY cohort, chrom, pos) > 0.5) AS wins
    FROM tagged_rows
)
SELECT
    cohort,
    variant_id,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY cohort ORDER BY variant_id) AS id_rank
FROM judged
GROUP BY cohort, variant_id
HAVING bool_or(wins) IS NOT TRUE
