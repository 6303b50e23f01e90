-- uses: tagged_rows
SELECT
    cohort,
    chrom,
    variant_id,
    count(*) AS n_rows,
    min(record_id) AS kept_record_id,
    count(DISTINCT (pos, ref_allele, alt_allele)) AS n_variants,
    count(DISTINCT calls) = 1 AS same_calls,
    coalesce(first(imputed ORDER BY record_id) AND bool_or(NOT imputed), false) AS typed_lost
FROM tagged_rows
WHERE variant_id <> '.'
GROUP BY ALL
HAVING n_rows > 1
