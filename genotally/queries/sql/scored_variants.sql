-- uses: matched_lines
SELECT DISTINCT cohort, list_name, variant_id, chrom, pos
FROM matched_lines
WHERE status IN ('alt', 'ref')
