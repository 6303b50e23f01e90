-- uses: study_rows
WITH cells AS (
    SELECT
        a.record_id AS record_a,
        b.record_id AS record_b,
        cohort,
        chrom,
        abs(a.pos - b.pos) AS distance,
        unnest(a.gt)::INTEGER AS x,
        unnest(b.gt)::INTEGER AS y
    FROM study_rows a JOIN study_rows b USING (cohort, chrom)
    WHERE record_a < record_b AND distance <= 10000
),
moments AS (
    SELECT
        * EXCLUDE (x, y),
        count(*) AS n_compared,
        count(*) * sum(x * y) - sum(x) * sum(y) AS covariance,
        (count(*) * sum(x * x) - sum(x) * sum(x)) * (count(*) * sum(y * y) - sum(y) * sum(y))
            AS variances
    FROM cells
    WHERE x + y IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (covariance, variances), covariance * covariance / variances AS r_squared
FROM moments
WHERE variances > 0 AND 2 * covariance * covariance >= variances
