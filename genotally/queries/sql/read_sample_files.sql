-- uses: file_lines
WITH headers AS (
    SELECT
        file_path,
        min(line_no) AS header_no,
        regexp_extract_all(arg_min(line, line_no)[2:], '[^ \t]+') AS names
    FROM file_lines
    WHERE file_path LIKE '%.psam' AND line[:4] IN ('#FID', '#IID')
    GROUP BY file_path
),
samples AS (
    SELECT
        file_path,
        (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1)::INTEGER AS sample_idx,
        if('FID' IN names, f[list_position(names, 'FID')], '0') AS fid,
        if('IID' IN names, f[list_position(names, 'IID')], '0') AS iid,
        if('PAT' IN names, f[list_position(names, 'PAT')], '0') AS pat,
        if('MAT' IN names, f[list_position(names, 'MAT')], '0') AS mat,
        CASE WHEN f[list_position(names, 'SEX')] IN ('1', 'M', 'm') THEN 1
            WHEN f[list_position(names, 'SEX')] IN ('2', 'F', 'f') THEN 2 END AS sex,
        CASE f[list_position(names, 'PHENO1')] WHEN '1' THEN 1 WHEN '2' THEN 2 END AS phenotype
    FROM file_lines JOIN headers USING (file_path)
    WHERE line_no > header_no AND len(f) > 0
)
SELECT *, sample_idx > min(sample_idx) OVER (PARTITION BY file_path, fid, iid) AS repeated
FROM samples
