-- uses: file_lines
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS contig_rank,
    t[1] AS contig,
    t[2]::BIGINT AS n_bases,
    t[3]::BIGINT AS byte_offset,
    t[4]::BIGINT AS line_bases,
    t[5]::BIGINT AS line_width,
    file_path IN (SELECT file_path FROM file_lines WHERE line_no = 1 AND line LIKE 'chr%')
        AS uses_chr_prefix
FROM file_lines
WHERE file_path LIKE '%.fai' AND line SIMILAR TO '[^\t]+(\t[0-9]{1,18}){4}'
