-- The raw lines without their ending, split at tabs (t) and at any blanks (f).
SELECT
    file_path,
    line_no,
    string_split(file_path, '/')[-1] AS file_name,
    regexp_replace(line_text, '\r$', '') AS line,
    string_split(line, chr(9)) AS t,
    regexp_extract_all(line, '[^ \t]+') AS f
FROM text_lines
