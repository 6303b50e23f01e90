-- What slicing, cleaning and normalizing leave.
-- uses: genotypes = sliced_rows
-- uses: genotypes = cleaned_rows
-- uses: normalized_rows
SELECT * FROM normalized_rows
