-- uses: genotypes = weight_variants
-- uses: normalized_rows
SELECT
    line_id,
    list_name,
    n.variant_id AS new_variant_id,
    CASE if(effect_allele SIMILAR TO '[[:ascii:]]+', upper(effect_allele), NULL)
        WHEN upper(g.alt_allele) THEN n.alt_allele
        WHEN upper(g.ref_allele) THEN n.ref_allele
    END AS new_effect_allele,
    beta,
    CASE
        WHEN g.record_id IS NULL THEN 'invalid'
        WHEN n.record_id IS NULL THEN 'ref_mismatch'
        WHEN n.variant_id = w.variant_id THEN 'unchanged'
        ELSE 'rewritten'
    END AS status
FROM weight_lists w
LEFT JOIN genotypes g ON g.record_id = line_id
LEFT JOIN normalized_rows n ON n.record_id = line_id
