-- uses: genotypes = sliced_rows
-- uses: genotypes = cleaned_rows
-- uses: sample_totals
SELECT * FROM sample_totals
