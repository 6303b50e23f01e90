-- uses: matched_lines
SELECT
    cohort,
    line_id,
    list_name,
    variant_id,
    status,
    record_id,
    CASE status WHEN 'alt' THEN alt_freq WHEN 'ref' THEN 1 - alt_freq END AS effect_freq
FROM matched_lines
