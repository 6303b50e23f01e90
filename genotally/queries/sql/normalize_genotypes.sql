-- uses: genotypes = normalized_rows
-- uses: row_listing
SELECT * FROM row_listing
