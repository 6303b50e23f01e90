-- The genotype rows with the facts that most jobs ask about.
SELECT
    *,
    regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]') AS autosomal,
    coalesce(filter_status, '.') IN ('PASS', '.') AS passes,
    contains(info, 'IMPUTED') AS imputed,
    list_count(gt) AS n_called,
    coalesce(list_sum(gt), 0)::BIGINT AS alt_count,
    array_to_string([coalesce(c::VARCHAR, '.') FOR c IN gt], '') AS calls
FROM genotypes
