-- uses: weight_lists = score_sets
-- uses: located_lines
SELECT DISTINCT variant_id FROM located_lines
