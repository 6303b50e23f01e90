-- uses: file_lines
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN len(t) <> 3 OR t[1] = '' OR t[2] = '' THEN 'bad_fields'
            WHEN t[3] IN ('', 'NA') THEN 'no_beta'
            WHEN t[3] SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                AND isfinite(try(t[3]::DOUBLE)) THEN 'ok'
            ELSE 'bad_beta'
        END AS status
    FROM file_lines
    WHERE file_path LIKE '%.score'
    QUALIFY count(DISTINCT file_path) OVER (PARTITION BY file_name) = 1
)
SELECT
    file_name[:-7] AS list_name,
    line_no,
    if(status = 'bad_fields', NULL, t[1]) AS variant_id,
    if(status = 'bad_fields', NULL, t[2]) AS effect_allele,
    if(status = 'ok', t[3]::DOUBLE, NULL) AS beta,
    status
FROM judged
WHERE line <> ''
