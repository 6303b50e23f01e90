-- uses: located_lines
SELECT list_name, count(DISTINCT (chrom, pos)) AS n_loci, count(*) - n_loci AS n_duplicates
FROM located_lines
GROUP BY list_name
