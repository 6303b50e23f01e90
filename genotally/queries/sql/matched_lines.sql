-- Every weight line in every cohort, with the row that it meets.
-- uses: cohorts, tagged_rows
WITH lines AS (
    SELECT
        *,
        CASE
            WHEN NOT valid THEN 'invalid'
            WHEN line_id > min(line_id)
                OVER (PARTITION BY valid, list_name, variant_id, effect_allele)
                THEN 'repeated'
        END AS fault
    FROM (
        SELECT *, (variant_id <> '.' AND effect_allele IS NOT NULL AND isfinite(beta)) IS TRUE
            AS valid
        FROM weight_lists
    )
),
first_rows AS (
    SELECT cohort, variant_id, record_id, chrom, pos, ref_allele, alt_allele, n_called, alt_count
    FROM tagged_rows
    WHERE autosomal
    QUALIFY record_id = min(record_id) OVER (PARTITION BY cohort, variant_id)
)
SELECT
    c.cohort,
    line_id,
    list_name,
    w.variant_id,
    beta,
    record_id,
    chrom,
    pos,
    coalesce(alt_count / nullif(2 * n_called, 0), 0.5) AS alt_freq,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN record_id IS NULL THEN 'absent'
        WHEN effect_allele = alt_allele THEN 'alt'
        WHEN effect_allele = ref_allele THEN 'ref'
        ELSE 'allele_mismatch'
    END AS status
FROM lines w
CROSS JOIN cohorts c
LEFT JOIN first_rows g
    ON g.cohort = c.cohort AND g.variant_id = if(fault IS NULL, w.variant_id, NULL)
