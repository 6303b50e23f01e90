-- uses: tagged_rows
SELECT record_id, cohort, chrom, pos, variant_id, ref_allele, alt_allele, calls
FROM tagged_rows
WHERE autosomal AND variant_id <> '.' AND variant_id IN (SELECT variant_id FROM weight_lists)
