-- uses: genotypes = well_measured_rows
-- uses: score_cohorts
SELECT * FROM score_cohorts
