-- uses: effect_counts
SELECT
    cohort,
    list_name,
    fid,
    iid,
    (row_number() OVER (
        PARTITION BY cohort, list_name, fid, iid
        ORDER BY round(beta * (d - mean_d), 9) DESC, line_id
    ))::INTEGER AS contribution_rank,
    line_id,
    variant_id,
    d AS effect_count,
    beta * (d - mean_d) AS contribution
FROM effect_counts
WHERE contribution > 1e-9
QUALIFY contribution_rank <= 5
