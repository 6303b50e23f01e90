-- uses: exclusion_list
SELECT cohort, variant_id, n_rows FROM exclusion_list
