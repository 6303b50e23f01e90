-- uses: normalized_rows
WITH places AS (
    SELECT cohort, variant_id, place, count(DISTINCT alt_copies) > 1 AS conflicts
    FROM (
        SELECT cohort, variant_id, unnest(range(len(gt))) AS place, unnest(gt) AS alt_copies
        FROM normalized_rows
    )
    GROUP BY ALL
)
SELECT
    n.cohort,
    n.variant_id,
    count(*) AS n_rows,
    count(DISTINCT (g.pos, upper(g.ref_allele), upper(g.alt_allele))) AS n_spellings,
    min(record_id) AS first_record_id,
    (SELECT count(*) FROM places p WHERE conflicts AND p.cohort = n.cohort
        AND p.variant_id = n.variant_id) AS n_conflicting
FROM normalized_rows n JOIN genotypes g USING (record_id)
GROUP BY n.cohort, n.variant_id
HAVING n_rows > 1
