-- uses: cohorts, tagged_rows, rows_in_regions
-- uses: genotypes = sliced_rows
-- uses: exclusion_list, cleaned_rows, normalized_rows
WITH counts AS (
    SELECT
        g.cohort,
        count(*) AS n_input,
        count(*) FILTER (autosomal) AS n_autosomal,
        count(*) FILTER (autosomal AND passes) AS n_pass,
        count(r.record_id) AS n_in_regions,
        count(s.record_id) AS n_sliced,
        count(c.record_id) AS n_cleaned,
        count(n.record_id) AS n_normalized,
        (SELECT count(*) FROM exclusion_list e WHERE e.cohort = g.cohort) AS n_excluded_ids,
        count(*) FILTER (n.pos <> g.pos OR n.ref_allele <> upper(g.ref_allele)
            OR n.alt_allele <> upper(g.alt_allele)) AS n_rewritten
    FROM tagged_rows g
    LEFT JOIN rows_in_regions r ON r.record_id = g.record_id
    LEFT JOIN genotypes s ON s.record_id = r.record_id
    LEFT JOIN cleaned_rows c ON c.record_id = s.record_id
    LEFT JOIN normalized_rows n ON n.record_id = c.record_id
    GROUP BY g.cohort
)
SELECT cohort, coalesce(COLUMNS('n_.*'), 0) FROM cohorts LEFT JOIN counts USING (cohort)
