-- uses: tagged_rows
SELECT * FROM genotypes
WHERE record_id IN (
    SELECT record_id
    FROM (
        SELECT *, [e[4:] FOR e IN string_split(info, ';') IF starts_with(e, 'R2=')][1] AS r2
        FROM tagged_rows
    )
    WHERE passes
        AND 100 * n_called >= 95 * len(gt)
        AND 100 * least(alt_count, 2 * n_called - alt_count) >= 2 * n_called
        AND (r2 SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            AND isfinite(try(r2::DOUBLE)) AND try(r2::DOUBLE) < 0.8) IS NOT TRUE
)
