-- uses: vcf_records
SELECT
    file_path,
    line_no,
    regexp_replace(t[1], '^chr', '') AS chrom,
    try(t[2]::BIGINT) AS pos,
    t[3] AS variant_id,
    t[4] AS ref_allele,
    t[5] AS alt_allele,
    t[7] AS filter_status,
    array_to_string([
        if(e SIMILAR TO '[01]([/|][01])?', (e[1]::INTEGER + e[-1]::INTEGER)::VARCHAR, '.')
        FOR e IN entries
    ], '') AS calls
FROM vcf_records
WHERE well_formed AND NOT contains(t[5], ',')
