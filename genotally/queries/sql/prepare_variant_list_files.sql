-- uses: read_score_files, read_wide_weight_files
WITH weights AS (
    SELECT file_path, line_no, list_name, variant_id FROM read_wide_weight_files
    UNION ALL
    SELECT file_path, line_no, list_name, variant_id
    FROM read_score_files
    JOIN (SELECT DISTINCT file_path FROM text_lines)
        ON string_split(file_path, '/')[-1] = list_name || '.score'
    WHERE status <> 'bad_fields'
),
located AS (
    SELECT
        *,
        string_split(regexp_replace(variant_id, '^chr', ''), ':') AS f,
        CASE WHEN len(f) = 4 AND f[1] SIMILAR TO '[1-9]|1[0-9]|2[0-2]'
            AND f[2] SIMILAR TO '[0-9]{1,18}' THEN [f[1]::BIGINT, f[2]::BIGINT] END AS locus
    FROM weights
),
shared AS (SELECT *, count(DISTINCT file_path) OVER (PARTITION BY locus) AS n_files FROM located)
SELECT
    file_path,
    count(DISTINCT list_name) AS n_score_sets,
    count(DISTINCT line_no) AS n_lines,
    count(DISTINCT line_no) FILTER (locus IS NULL) AS n_invalid,
    count(DISTINCT locus) AS n_loci,
    n_lines - n_invalid - n_loci AS n_duplicates,
    count(DISTINCT locus) FILTER (n_files = 1) AS n_own_loci
FROM shared
GROUP BY file_path
