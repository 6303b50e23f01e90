-- uses: target_regions = weight_regions
-- uses: genotypes = run_rows, weight_lists = score_sets
-- uses: score_cohorts
SELECT * FROM score_cohorts
