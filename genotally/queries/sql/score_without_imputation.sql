-- uses: effect_counts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    2 * count(d) AS allele_ct,
    2 * count(d) AS denom,
    coalesce(sum(d), 0)::BIGINT AS named_allele_dosage_sum,
    sum(beta * d) / denom AS score_avg,
    coalesce(sum(beta * d), 0) AS score_sum
FROM effect_counts
GROUP BY cohort, list_name, fid, iid
