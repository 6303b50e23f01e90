-- uses: weight_lists = revised_weights
-- uses: score_cohorts
SELECT * FROM score_cohorts
