-- The scores with the value by which they are compared.
-- uses: score_cohorts
SELECT *, round(score_sum::DECIMAL(28, 11), 6) AS level
FROM score_cohorts LEFT JOIN subjects USING (cohort, fid, iid)
