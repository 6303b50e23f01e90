-- uses: cohorts, located_lines
WITH fits AS (
    SELECT
        c.cohort,
        line_id,
        effect_allele,
        g.record_id,
        w.ref_allele = translate(w.alt_allele, 'ACGT', 'TGCA') AS ambiguous,
        w.ref_allele || '>' || w.alt_allele AS listed,
        CASE upper(g.ref_allele || '>' || g.alt_allele)
            WHEN listed THEN 1
            WHEN reverse(listed) THEN 2
            WHEN translate(listed, 'ACGT', 'TGCA') THEN 3
            WHEN reverse(translate(listed, 'ACGT', 'TGCA')) THEN 4
            ELSE 5
        END AS fit
    FROM located_lines w
    CROSS JOIN cohorts c
    LEFT JOIN genotypes g ON (g.cohort, g.chrom, g.pos) = (c.cohort, w.chrom, w.pos)
    WHERE listed SIMILAR TO '[ACGT]>[ACGT]' AND w.ref_allele <> w.alt_allele
        AND effect_allele IN (w.ref_allele, w.alt_allele)
)
SELECT
    cohort,
    line_id,
    ['same', 'swapped', 'flipped', 'flipped_swapped', 'absent'][fit] AS status,
    if(fit < 5, record_id, NULL) AS record_id,
    CASE WHEN fit <= 2 THEN effect_allele
        WHEN fit <= 4 THEN translate(effect_allele, 'ACGT', 'TGCA')
        END AS counted_allele,
    ambiguous
FROM fits
QUALIFY row_number() OVER (PARTITION BY cohort, line_id ORDER BY fit, fits.record_id) = 1
