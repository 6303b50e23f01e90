-- uses: tagged_rows, usable_regions
SELECT * FROM genotypes
WHERE record_id IN (
    SELECT record_id FROM tagged_rows JOIN usable_regions USING (chrom)
    WHERE autosomal AND passes AND pos BETWEEN start_pos AND end_pos
)
