-- uses: check_ref_alleles, row_listing
WITH repaired AS (
    SELECT
        g.*,
        status = 'swapped' AS swapped,
        upper(if(swapped, alt_allele, ref_allele)) AS ref,
        upper(if(swapped, ref_allele, alt_allele)) AS alt
    FROM row_listing g JOIN check_ref_alleles USING (record_id)
    WHERE status IN ('ok', 'swapped')
)
SELECT
    record_id,
    cohort,
    chrom,
    pos,
    concat_ws(':', 'chr' || chrom, pos, ref, alt) AS variant_id,
    ref AS ref_allele,
    alt AS alt_allele,
    swapped,
    if(swapped, translate(calls, '02', '20'), calls) AS calls
FROM repaired
