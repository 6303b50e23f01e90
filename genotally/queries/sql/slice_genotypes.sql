-- uses: genotypes = sliced_rows
-- uses: row_listing
SELECT * FROM row_listing
