-- uses: slice_genotypes
SELECT * FROM slice_genotypes
