-- Each cohort's first autosomal row for each ID of the study table.
-- uses: tagged_rows
SELECT record_id, cohort, chrom, pos, variant_id, gt
FROM tagged_rows
WHERE autosomal AND variant_id <> '.' AND variant_id IN (SELECT snp FROM wide_weights)
QUALIFY record_id = min(record_id) OVER (PARTITION BY cohort, variant_id)
