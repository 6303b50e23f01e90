SELECT
    file_path,
    min(line_no) AS header_no,
    string_split(regexp_replace(arg_min(line_text, line_no), '\r$', ''), chr(9)) AS names
FROM vcf_lines
WHERE starts_with(line_text, '#CHROM')
GROUP BY file_path
