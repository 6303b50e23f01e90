SELECT
    record_id,
    cohort,
    variant_id,
    array_to_string([coalesce(c::VARCHAR, '.') FOR c IN recalled], '') AS calls,
    list_count(recalled)::INTEGER AS n_called,
    len([1 FOR c IN list_zip(gt, recalled) IF c[1] IS NOT NULL AND c[2] IS NULL])::INTEGER
        AS n_lost,
    len([1 FOR c IN list_zip(gt, recalled) IF c[1] IS NULL AND c[2] IS NOT NULL])::INTEGER
        AS n_gained
FROM (
    SELECT *, [if(abs(d::DOUBLE - round(d)) <= 0.1, round(d)::INTEGER, NULL) FOR d IN ds]
        AS recalled
    FROM genotypes
    WHERE ds IS NOT NULL
)
