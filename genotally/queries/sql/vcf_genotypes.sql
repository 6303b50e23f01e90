-- The passing VCF records in the shape of genotype rows, each file being a cohort.
-- uses: import_vcf, vcf_records
SELECT
    row_number() OVER (ORDER BY file_path, line_no) AS record_id,
    file_path AS cohort,
    chrom,
    pos,
    concat_ws(':', 'chr' || chrom, pos, ref_allele, alt_allele) AS variant_id,
    ref_allele,
    alt_allele,
    filter_status,
    NULL::VARCHAR AS info,
    [try(c::TINYINT) FOR c IN string_split(calls, '')] AS gt,
    [
        CASE WHEN d SIMILAR TO '([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AND try(d::FLOAT) <= 2
            THEN d::FLOAT END
        FOR d IN [split(s, ':')[list_position(split(t[9], ':'), 'DS')] FOR s IN t[10:]]
    ] AS ds
FROM import_vcf JOIN vcf_records USING (file_path, line_no)
WHERE filter_status IN ('PASS', '.')
