-- The weights' variants in the shape of genotype rows.
-- uses: located_lines
SELECT line_id AS record_id, list_name AS cohort, chrom, pos, variant_id, ref_allele, alt_allele
FROM located_lines
WHERE ref_allele SIMILAR TO '[[:ascii:]]+' AND alt_allele SIMILAR TO '[[:ascii:]]+'
