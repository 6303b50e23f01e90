-- uses: exclusion_list
SELECT * FROM genotypes ANTI JOIN exclusion_list USING (cohort, variant_id)
