-- uses: persons
WITH shards AS (
    SELECT
        cohort,
        n::VARCHAR AS chrom,
        (SELECT if(contig LIKE 'chr%', 'chr', '')
        FROM contig_index WHERE line_no = 1) || n AS contig
    FROM (SELECT DISTINCT cohort FROM subjects) CROSS JOIN range(1, 23) autosomes (n)
),
counted AS (
    SELECT
        cohort,
        chrom,
        (SELECT count(*) FROM shard_samples l WHERE l.cohort = s.cohort AND l.chrom = s.chrom)
            AS n_samples,
        (SELECT count(*) FROM persons p WHERE p.cohort = s.cohort) AS n_persons,
        count(pos) AS n_variants,
        count(pos) FILTER (pos > coalesce(n_bases, 0)) AS n_off_contig
    FROM shards s LEFT JOIN contig_index USING (contig) LEFT JOIN genotypes USING (cohort, chrom)
    GROUP BY s.cohort, s.chrom
)
SELECT
    cohort,
    chrom,
    n_samples,
    n_variants,
    n_persons - n_samples AS n_absent,
    n_off_contig,
    CASE WHEN n_samples = 0 THEN 'missing' WHEN n_variants = 0 THEN 'empty' ELSE 'ok' END AS status
FROM counted
