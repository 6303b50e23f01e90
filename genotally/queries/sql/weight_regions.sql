-- uses: weight_lists = score_sets
-- uses: located_lines
SELECT DISTINCT 'combined' AS region_set, chrom, pos AS start_pos, pos AS end_pos FROM located_lines
