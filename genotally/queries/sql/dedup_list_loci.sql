-- uses: located_lines
SELECT
    list_name,
    chrom_rank AS chrom,
    pos,
    min(line_id) AS first_line_id,
    arg_min(variant_id, line_id) AS variant_id,
    count(*) - 1 AS n_duplicates,
    row_number() OVER (PARTITION BY list_name ORDER BY min(line_id)) AS locus_rank
FROM located_lines
GROUP BY list_name, chrom_rank, pos
