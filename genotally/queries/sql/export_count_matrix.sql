-- uses: person_calls, tagged_rows
WITH counted AS (
    SELECT list_name, variant_id, arg_min(effect_allele, line_id) AS allele
    FROM weight_lists
    WHERE variant_id <> '.' AND effect_allele IS NOT NULL
    GROUP BY ALL
),
first_rows AS (
    SELECT record_id, variant_id, chrom, pos, ref_allele, alt_allele
    FROM tagged_rows
    WHERE autosomal
    QUALIFY record_id = min(record_id) OVER (PARTITION BY cohort, variant_id)
),
cells AS (
    SELECT
        *,
        CASE allele WHEN alt_allele THEN alt_copies WHEN ref_allele THEN 2 - alt_copies
            ELSE 0 * alt_copies END AS cell
    FROM counted JOIN first_rows USING (variant_id) JOIN person_calls USING (record_id)
)
SELECT
    cohort,
    list_name,
    fid,
    iid,
    count(*) AS n_variants,
    string_agg(coalesce(cell::VARCHAR, '.'), '' ORDER BY chrom::INTEGER, pos, record_id) AS counts
FROM cells
GROUP BY ALL
