-- uses: tagged_rows
WITH counted AS (
    SELECT
        *,
        [(len(calls) - len(replace(calls, c, '')))::INTEGER FOR c IN ['0', '1', '2', '.']] AS seen,
        nullif(nullif(alt_count / nullif(2 * n_called, 0), 0), 1) AS p,
        [n_called * (1 - p) ^ 2, 2 * n_called * p * (1 - p), n_called * p ^ 2] AS expected
    FROM tagged_rows
    WHERE autosomal
)
SELECT
    record_id,
    cohort,
    variant_id,
    seen[1] AS n_hom_ref,
    seen[2] AS n_het,
    seen[3] AS n_hom_alt,
    seen[4] AS n_missing,
    n_called / nullif(len(gt), 0) AS call_rate,
    list_sum([(seen[i] - expected[i]) ^ 2 / expected[i] FOR i IN [1, 2, 3]]) AS hwe_chi_square
FROM counted
