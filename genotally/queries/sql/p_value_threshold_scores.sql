-- uses: weight_lists = study_list
-- uses: effect_counts, persons
SELECT
    cohort,
    fid,
    iid,
    threshold,
    count(term) FILTER (p_value <= threshold::DOUBLE) AS n_weights,
    coalesce(sum(term) FILTER (p_value <= threshold::DOUBLE), 0) AS score_sum
FROM persons
LEFT JOIN effect_counts USING (cohort, fid, iid)
LEFT JOIN wide_weights USING (line_id)
CROSS JOIN (SELECT unnest(['5e-8', '1e-5', '0.001', '0.05', '0.5', '1']) AS threshold)
GROUP BY ALL
