-- uses: weight_lists = score_sets
-- uses: score_cohorts
SELECT
    cohort,
    a.list_name AS list_a,
    b.list_name AS list_b,
    count(*) AS n_persons,
    CASE WHEN least(stddev_samp(a.score_sum), stddev_samp(b.score_sum)) >= 1e-9
        THEN corr(a.score_sum, b.score_sum) END AS correlation
FROM score_cohorts a JOIN score_cohorts b USING (cohort, fid, iid)
WHERE list_a < list_b
GROUP BY ALL
