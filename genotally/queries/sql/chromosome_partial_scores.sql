-- uses: effect_counts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    chrom,
    count(*) AS n_weights,
    count(*) - count(d) AS n_filled,
    sum(term) AS score_sum
FROM effect_counts
GROUP BY ALL
