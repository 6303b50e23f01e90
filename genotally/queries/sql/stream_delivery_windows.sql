-- uses: tagged_rows
SELECT
    cohort,
    time_bucket(INTERVAL 1 HOUR, called_at) AS window_start,
    count(*) AS n_rows,
    count(*) FILTER (NOT passes) AS n_failed,
    count(*) FILTER (imputed) AS n_imputed,
    sum(len(gt))::BIGINT AS n_calls,
    sum(len(gt) - n_called)::BIGINT AS n_missing
FROM tagged_rows
GROUP BY ALL
