SELECT region_set, regexp_replace(chrom, '^chr', '') AS chrom, start_pos, end_pos
FROM target_regions
WHERE chrom IS NOT NULL AND start_pos <= end_pos
