-- uses: genotypes = run_rows
-- uses: aligned_listing
SELECT * FROM aligned_listing
