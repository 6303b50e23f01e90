-- uses: file_lines
WITH beta_columns AS (
    SELECT file_path, len(t) AS n_fields, name, min(place) AS place
    FROM (
        SELECT *, unnest(t) AS name, generate_subscripts(t, 1) AS place
        FROM file_lines
        WHERE file_path LIKE '%.tsv' AND line_no = 1
    )
    WHERE place > 2 AND starts_with(name, 'Beta_')
    GROUP BY ALL
)
SELECT
    file_path,
    line_no,
    file_name[:-5] || '_' || name[6:] AS list_name,
    nullif(t[1], '') AS variant_id,
    nullif(t[2], '') AS effect_allele,
    CASE WHEN t[place] SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        AND isfinite(try(t[place]::DOUBLE)) THEN t[place]::DOUBLE END AS beta
FROM file_lines JOIN beta_columns USING (file_path)
WHERE line_no > 1 AND len(t) = n_fields
