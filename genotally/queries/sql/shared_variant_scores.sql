-- uses: weight_lists = shared_weights
-- uses: score_cohorts
SELECT * FROM score_cohorts
