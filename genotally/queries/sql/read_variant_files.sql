-- uses: file_lines
WITH headers AS (
    SELECT file_path, min(line_no) AS header_no, arg_min(f, line_no) AS names
    FROM file_lines
    WHERE file_path LIKE '%.pvar' AND starts_with(line, '#CHROM')
    GROUP BY file_path
)
SELECT
    file_path,
    line_no,
    regexp_replace(f[list_position(names, '#CHROM')], '^chr', '') AS chrom,
    f[list_position(names, 'POS')]::BIGINT AS pos,
    f[list_position(names, 'ID')] AS variant_id,
    f[list_position(names, 'REF')] AS ref_allele,
    f[list_position(names, 'ALT')] AS alt_allele,
    f[list_position(names, 'FILTER')] AS filter_status,
    f[list_position(names, 'INFO')] AS info
FROM file_lines JOIN headers USING (file_path)
WHERE line_no > header_no
    AND len(f) <= len(names)
    AND variant_id || ref_allele || alt_allele IS NOT NULL
    AND f[list_position(names, 'POS')] SIMILAR TO '[0-9]{1,18}'
