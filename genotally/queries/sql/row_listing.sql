-- uses: tagged_rows
SELECT record_id, cohort, chrom, pos, variant_id, ref_allele, alt_allele, calls FROM tagged_rows
