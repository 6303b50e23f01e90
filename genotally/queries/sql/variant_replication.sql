-- uses: effect_counts
WITH cells AS (
    SELECT
        cohort,
        line_id,
        sum(d) FILTER (phenotype = 2)::DOUBLE + 0.5 AS a,
        sum(2 - d) FILTER (phenotype = 2)::DOUBLE + 0.5 AS b,
        sum(d) FILTER (phenotype = 1)::DOUBLE + 0.5 AS c,
        sum(2 - d) FILTER (phenotype = 1)::DOUBLE + 0.5 AS e,
        1 / (1 / a + 1 / b + 1 / c + 1 / e) AS weight
    FROM effect_counts JOIN subjects USING (cohort, fid, iid)
    GROUP BY cohort, line_id
    HAVING weight IS NOT NULL
)
SELECT
    line_id,
    list_name,
    variant_id,
    beta,
    count(*) AS n_cohorts,
    sum(weight * ln(a * e / (b * c))) / sum(weight) AS log_odds,
    1 / sqrt(sum(weight)) AS std_error,
    log_odds / std_error AS z_score
FROM cells JOIN weight_lists USING (line_id)
GROUP BY line_id, list_name, variant_id, beta
