-- uses: exclusion_list
SELECT cohort, count(variant_id) AS n_excluded
FROM (SELECT DISTINCT cohort FROM genotypes) LEFT JOIN exclusion_list USING (cohort)
GROUP BY cohort
