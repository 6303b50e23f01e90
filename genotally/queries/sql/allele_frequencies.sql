-- uses: tagged_rows
SELECT
    record_id,
    cohort,
    variant_id,
    n_called,
    alt_count,
    alt_count / nullif(2 * n_called, 0) AS alt_freq,
    least(alt_freq, 1 - alt_freq) AS minor_freq
FROM tagged_rows
WHERE autosomal
