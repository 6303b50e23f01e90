-- The weight lines whose ID names a locus on an autosome.
-- uses: parse_variant_ids
SELECT * EXCLUDE (status)
FROM weight_lists JOIN parse_variant_ids USING (list_name, line_id)
WHERE chrom_rank <= 22
