SELECT
    cohort,
    chrom,
    row_number() OVER (PARTITION BY cohort, chrom ORDER BY pos, record_id) AS line_rank,
    array_to_string(
        [chrom, pos::VARCHAR, variant_id, ref_allele, alt_allele, '.', coalesce(filter_status, '.'),
            coalesce(info, '.'), 'GT']
            || [coalesce(['0/0', '0/1', '1/1'][c + 1], './.') FOR c IN gt],
        chr(9)
    ) AS line_text
FROM genotypes
UNION ALL
SELECT
    cohort,
    chrom,
    0,
    concat_ws(
        chr(9), '#CHROM', 'POS', 'ID', 'REF', 'ALT', 'QUAL', 'FILTER', 'INFO', 'FORMAT',
        string_agg(fid || '^' || iid, chr(9) ORDER BY sample_idx)
    )
FROM (SELECT DISTINCT cohort, chrom FROM genotypes) LEFT JOIN shard_samples USING (cohort, chrom)
GROUP BY cohort, chrom
