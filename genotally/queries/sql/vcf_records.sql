-- The records of the VCF files, split at tabs (t), with each sample's GT entry.
-- uses: vcf_headers
SELECT
    *,
    len(t) = len(names) AND len(t) >= 10 AND t[2] SIMILAR TO '[0-9]{1,18}' AS well_formed,
    [string_split(s, ':')[list_position(string_split(t[9], ':'), 'GT')] FOR s IN t[10:]] AS entries
FROM (
    SELECT file_path, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS t
    FROM vcf_lines
)
JOIN vcf_headers USING (file_path)
WHERE line_no > header_no AND t <> ['']
