-- uses: genotypes = run_rows
-- uses: sample_totals
SELECT * FROM sample_totals
