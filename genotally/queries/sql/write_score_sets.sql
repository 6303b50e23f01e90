-- uses: score_sets
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY line_id) AS line_no,
    nullif(variant_id, '') AS variant_id,
    nullif(effect_allele, '') AS effect_allele,
    beta
FROM score_sets
