-- uses: file_lines
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN len(f) < 3 THEN 'bad_fields'
            WHEN f[2] || ' ' || f[3] NOT SIMILAR TO '[0-9]{1,18} [0-9]{1,18}' THEN 'bad_number'
            WHEN f[2]::BIGINT = 0 OR f[2]::BIGINT > f[3]::BIGINT THEN 'bad_range'
            ELSE 'ok'
        END AS status
    FROM file_lines
    WHERE file_path LIKE '%.bed' AND f[1] NOT LIKE '#%' AND f[1] NOT IN ('track', 'browser')
)
SELECT
    file_path,
    line_no,
    if(status = 'ok', regexp_replace(f[1], '^chr', ''), NULL) AS chrom,
    if(status = 'ok', f[2]::BIGINT, NULL) AS start_pos,
    if(status = 'ok', f[3]::BIGINT, NULL) AS end_pos,
    status
FROM judged
