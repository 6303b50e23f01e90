-- uses: cohorts, located_lines, tagged_rows
WITH passing AS (SELECT record_id, cohort, chrom, pos, variant_id FROM tagged_rows WHERE passes),
absent AS (
    SELECT DISTINCT cohort, variant_id, chrom, pos
    FROM (SELECT *
    FROM located_lines CROSS JOIN cohorts) ANTI JOIN passing USING (cohort, variant_id)
)
SELECT cohort, a.variant_id, record_id AS nearest_record_id, g.pos - a.pos AS pos_difference
FROM absent a LEFT JOIN passing g USING (cohort, chrom)
QUALIFY row_number() OVER (
    PARTITION BY cohort, a.variant_id ORDER BY abs(g.pos - a.pos), g.pos, record_id
) = 1
