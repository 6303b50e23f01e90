WITH versions AS (
    SELECT list_name, variant_id, effect_allele, beta, line_id
    FROM weight_lists WHERE isfinite(beta)
    UNION ALL BY NAME
    SELECT * FROM weight_revisions
    WHERE change_kind = 'drop' OR (change_kind = 'set' AND isfinite(beta))
)
SELECT list_name, variant_id, effect_allele, beta, revision_id
FROM versions
WHERE variant_id <> '.' AND effect_allele IS NOT NULL
QUALIFY change_kind IS DISTINCT FROM 'drop' AND row_number() OVER (
    PARTITION BY list_name, variant_id, effect_allele
    ORDER BY revised_at DESC NULLS LAST, revision_id DESC, line_id
) = 1
