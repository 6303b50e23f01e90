-- uses: revised_scores, score_cohorts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    o.score_sum AS old_score_sum,
    o.denom AS old_denom,
    n.score_sum AS new_score_sum,
    n.denom AS new_denom
FROM score_cohorts o FULL JOIN revised_scores n USING (cohort, list_name, fid, iid)
