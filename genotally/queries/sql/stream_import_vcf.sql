-- uses: import_vcf, vcf_headers, vcf_records
SELECT
    file_path,
    if(h.header_no IS NULL, 'no_header', 'imported') AS status,
    greatest(len(h.names) - 9, 0) AS n_samples,
    count(calls) AS n_accepted,
    count(*) FILTER (well_formed AND calls IS NULL) AS n_multiallelic,
    count(*) FILTER (NOT well_formed) AS n_malformed,
    coalesce(sum(len(regexp_replace(calls, '[012]', '', 'g'))), 0)::BIGINT AS n_missing_calls
FROM (SELECT DISTINCT file_path FROM vcf_lines)
LEFT JOIN vcf_headers h USING (file_path)
LEFT JOIN vcf_records USING (file_path)
LEFT JOIN import_vcf USING (file_path, line_no)
GROUP BY ALL
