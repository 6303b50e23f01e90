-- uses: target_regions = weight_regions
-- uses: cohorts, listed_ids, normalized_rows, rows_in_regions
-- uses: genotypes = sliced_rows
-- uses: cleaned_rows
WITH candidates AS (
    SELECT
        cohort,
        variant_id,
        record_id,
        CASE
            WHEN coalesce(filter_status, '.') NOT IN ('PASS', '.') THEN 1
            WHEN record_id NOT IN (SELECT record_id FROM rows_in_regions) THEN 2
            WHEN record_id NOT IN (SELECT record_id FROM genotypes) THEN 3
            WHEN record_id NOT IN (SELECT record_id FROM cleaned_rows) THEN 4
            ELSE 5
        END AS fate
    FROM normalized_rows
)
SELECT
    cohort,
    variant_id,
    count(fate) AS n_candidates,
    coalesce(
        ['failed_filter', 'outside_regions', 'repeated_id', 'excluded', 'available'][max(fate)],
        'no_variant'
    ) AS outcome,
    first(record_id ORDER BY fate DESC, record_id) AS record_id
FROM listed_ids CROSS JOIN cohorts LEFT JOIN candidates USING (cohort, variant_id)
GROUP BY cohort, variant_id
