-- uses: effect_counts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    2 * count(d) AS allele_ct,
    2 * count(*) AS denom,
    coalesce(sum(d), 0)::BIGINT AS named_allele_dosage_sum,
    fsum(term) / denom AS score_avg,
    fsum(term) AS score_sum
FROM effect_counts
GROUP BY cohort, list_name, fid, iid
