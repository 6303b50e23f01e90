-- uses: usable_regions
SELECT
    chrom,
    start_pos,
    end_pos,
    count(DISTINCT region_set) AS n_sets,
    row_number() OVER (
        ORDER BY list_position(range(1, 23)::VARCHAR[] || ['X', 'Y', 'M', 'MT'], chrom) NULLS LAST,
            chrom, start_pos, end_pos
    ) AS region_rank
FROM usable_regions
GROUP BY chrom, start_pos, end_pos
