-- uses: linked_weight_pairs, study_rows
WITH RECURSIVE links AS (
    SELECT record_a AS a, record_b AS b FROM linked_weight_pairs
    UNION ALL
    SELECT record_b, record_a FROM linked_weight_pairs
),
reach AS (
    SELECT record_id AS origin, record_id FROM study_rows
    UNION
    SELECT origin, b FROM reach JOIN links ON a = record_id
)
SELECT
    origin AS record_id,
    cohort,
    chrom,
    min(reach.record_id) AS block_id,
    count(*) AS block_size,
    min(pos) AS start_pos,
    max(pos) AS end_pos
FROM reach JOIN study_rows USING (record_id)
GROUP BY origin, cohort, chrom
