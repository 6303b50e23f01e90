-- uses: person_calls, persons, tagged_rows
SELECT
    cohort,
    fid,
    iid,
    count(record_id) AS n_variants,
    count(alt_copies) AS n_called,
    count(*) FILTER (alt_copies = 1) AS n_het,
    n_called / nullif(n_variants, 0) AS call_rate,
    coalesce(sum(2 * p * (1 - p)) FILTER (alt_copies IS NOT NULL), 0) AS expected_het,
    1 - n_het / nullif(expected_het, 0) AS inbreeding
FROM persons
LEFT JOIN (
    SELECT c.*, alt_count / nullif(2 * g.n_called, 0) AS p
    FROM person_calls c JOIN tagged_rows g USING (record_id)
    WHERE autosomal AND passes
) USING (cohort, fid, iid)
GROUP BY cohort, fid, iid
