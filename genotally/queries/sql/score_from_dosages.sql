-- uses: effect_counts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    2 * count(dosage_d) AS allele_ct,
    2 * count(*) AS denom,
    coalesce(sum(dosage_d), 0) AS named_allele_dosage_sum,
    sum(dosage_term) / denom AS score_avg,
    sum(dosage_term) AS score_sum
FROM effect_counts
GROUP BY cohort, list_name, fid, iid
