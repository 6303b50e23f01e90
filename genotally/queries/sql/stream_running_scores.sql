-- uses: score_cohorts
SELECT * FROM score_cohorts
