-- uses: ranked_scores
SELECT
    cohort,
    list_name,
    fid,
    iid,
    CASE WHEN stddev_samp(score_sum) OVER scale >= 1e-9
        THEN (score_sum - avg(score_sum) OVER scale) / stddev_samp(score_sum) OVER scale END
            AS z_score,
    rank() OVER (scale ORDER BY level DESC) AS risk_rank,
    100 * cume_dist() OVER (scale ORDER BY level) AS percentile,
    risk_rank <= ceil(count(*) OVER scale / 20) AS high_risk
FROM ranked_scores
WINDOW scale AS (PARTITION BY cohort, list_name)
