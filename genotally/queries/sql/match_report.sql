-- uses: matched_lines
SELECT
    cohort,
    list_name,
    count(*) FILTER (status = 'alt') AS n_alt,
    count(*) FILTER (status = 'ref') AS n_ref,
    count(*) FILTER (status = 'allele_mismatch') AS n_allele_mismatch,
    count(*) FILTER (status = 'absent') AS n_absent,
    count(*) FILTER (status = 'repeated') AS n_repeated,
    count(*) FILTER (status = 'invalid') AS n_invalid,
    count(DISTINCT variant_id) FILTER (status IN ('alt', 'ref')) AS n_variants_used,
    coalesce(sum(abs(beta)) FILTER (status IN ('alt', 'ref')), 0)
        / nullif(sum(abs(beta)) FILTER (status NOT IN ('invalid', 'repeated')), 0) AS beta_share
FROM matched_lines
GROUP BY ALL
