-- uses: effect_counts
SELECT
    cohort,
    list_name,
    variant_id,
    effect_allele,
    beta,
    string_agg(coalesce(d::VARCHAR, '.'), '' ORDER BY fid, iid) AS counts,
    any_value(mean_d) AS filled_count
FROM effect_counts JOIN (SELECT line_id, effect_allele FROM weight_lists) USING (line_id)
GROUP BY ALL
