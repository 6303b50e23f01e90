-- uses: genotypes = vcf_genotypes, shard_samples = vcf_samples
-- uses: score_from_dosages
SELECT
    cohort AS file_path,
    list_name,
    s.fid::INTEGER AS sample_idx,
    if(len(parts) = 2, parts[1], '0') AS fid,
    if(len(parts) = 2, parts[2], s.iid) AS iid,
    * EXCLUDE (cohort, list_name, fid, iid, parts)
FROM (SELECT *, string_split(iid, '^') AS parts FROM score_from_dosages) s
