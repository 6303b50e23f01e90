-- uses: file_lines
WITH lines AS (
    SELECT
        *,
        count(*) FILTER (line LIKE '>%') OVER (PARTITION BY file_path ORDER BY line_no) AS contig_no
    FROM file_lines
    WHERE file_path LIKE '%.fa'
),
contigs AS (
    SELECT
        file_path,
        regexp_extract(arg_min(line, line_no), '^>([^ \t]*)', 1) AS contig,
        translate(
            string_agg(line, '' ORDER BY line_no) FILTER (line NOT LIKE '>%'),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS text
    FROM lines
    WHERE contig_no > 0
    GROUP BY file_path, contig_no
    QUALIFY contig_no = min(contig_no) OVER (PARTITION BY file_path, contig)
)
SELECT file_path, contig, start_pos, text[start_pos:start_pos + 999] AS bases
FROM (SELECT *, unnest(range(1, len(text) + 1, 1000)) AS start_pos FROM contigs)
