-- uses: file_lines, read_variant_files
WITH judged AS (
    SELECT
        file_path,
        variant_id,
        contains(info, 'IMPUTED') AS imputed,
        imputed = (avg(imputed::INTEGER) OVER (PARTITION BY file_path, chrom, pos) > 0.5) AS wins
    FROM read_variant_files
    WHERE file_path IN (
        SELECT file_path FROM file_lines WHERE starts_with(line, '#CHROM')
        GROUP BY file_path HAVING list_contains(arg_min(f, line_no), 'INFO')
    )
)
SELECT
    file_path,
    variant_id,
    row_number() OVER (PARTITION BY file_path ORDER BY variant_id) AS id_rank
FROM judged
GROUP BY file_path, variant_id
HAVING bool_or(wins) IS NOT TRUE
