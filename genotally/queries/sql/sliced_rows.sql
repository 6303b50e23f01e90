-- uses: rows_in_regions
SELECT * FROM rows_in_regions
QUALIFY variant_id = '.' OR record_id = min(record_id) OVER (PARTITION BY cohort, chrom, variant_id)
