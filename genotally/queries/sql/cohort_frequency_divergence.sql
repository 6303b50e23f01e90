-- uses: tagged_rows
WITH first_rows AS (
    SELECT chrom, pos, ref_allele, alt_allele, n_called AS n, alt_count / (2 * n_called) AS p
    FROM tagged_rows
    WHERE autosomal AND passes AND n_called > 0
    QUALIFY record_id = min(record_id)
        OVER (PARTITION BY cohort, chrom, pos, ref_allele, alt_allele)
),
pooled AS (
    SELECT *, sum(n * p) OVER variant / sum(n) OVER variant AS pooled_freq
    FROM first_rows
    WINDOW variant AS (PARTITION BY chrom, pos, ref_allele, alt_allele)
)
SELECT
    chrom,
    pos,
    ref_allele,
    alt_allele,
    count(*) AS n_cohorts,
    min(p) AS min_freq,
    max(p) AS max_freq,
    pooled_freq,
    sum(n * (p - pooled_freq) ^ 2) / sum(n) / nullif(pooled_freq * (1 - pooled_freq), 0) AS fst
FROM pooled
GROUP BY chrom, pos, ref_allele, alt_allele, pooled_freq
HAVING n_cohorts > 1
