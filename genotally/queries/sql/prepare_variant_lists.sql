-- uses: weight_regions
SELECT
    chrom::INTEGER AS chrom,
    start_pos,
    end_pos,
    row_number() OVER (ORDER BY chrom::INTEGER, start_pos) AS region_rank
FROM weight_regions
