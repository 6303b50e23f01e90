WITH judged AS (
    SELECT
        *,
        string_split(variant_id, ':') AS f,
        regexp_replace(f[1], '^chr', '') AS name,
        CASE
            WHEN coalesce(variant_id, '') IN ('', '.') THEN 'no_id'
            WHEN len(f) <> 4 THEN 'bad_fields'
            WHEN NOT regexp_full_match(name, '[1-9]|1[0-9]|2[0-2]|X|Y|M|MT') THEN 'bad_chrom'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_pos'
            ELSE 'ok'
        END AS status
    FROM weight_lists
)
SELECT
    line_id,
    list_name,
    if(status = 'ok', name, NULL) AS chrom,
    CASE chrom WHEN 'X' THEN 23 WHEN 'Y' THEN 24 WHEN 'M' THEN 25 WHEN 'MT' THEN 25
        ELSE chrom::INTEGER END AS chrom_rank,
    if(status = 'ok', f[2]::BIGINT, NULL) AS pos,
    if(status = 'ok', f[3], NULL) AS ref_allele,
    if(status = 'ok', f[4], NULL) AS alt_allele,
    status
FROM judged
