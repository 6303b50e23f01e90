-- uses: matched_lines
SELECT * FROM weight_lists
WHERE line_id NOT IN (SELECT line_id FROM matched_lines WHERE status NOT IN ('alt', 'ref'))
