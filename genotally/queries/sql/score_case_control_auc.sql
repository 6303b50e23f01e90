-- uses: ranked_scores
WITH pairs AS (
    SELECT cohort, list_name, avg((sign(a.level - b.level) + 1) / 2) AS auc
    FROM ranked_scores a JOIN ranked_scores b USING (cohort, list_name)
    WHERE a.phenotype = 2 AND b.phenotype = 1
    GROUP BY ALL
)
SELECT
    cohort,
    list_name,
    count(*) FILTER (phenotype = 2) AS n_cases,
    count(*) FILTER (phenotype = 1) AS n_controls,
    avg(score_sum) FILTER (phenotype = 2) AS mean_case,
    avg(score_sum) FILTER (phenotype = 1) AS mean_control,
    auc
FROM ranked_scores LEFT JOIN pairs USING (cohort, list_name)
WHERE phenotype IN (1, 2)
GROUP BY ALL
