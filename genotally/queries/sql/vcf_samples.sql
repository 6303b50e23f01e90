-- The VCF samples in the shape of shard lists. Their place stands in for fid, as names may repeat.
-- uses: vcf_headers
SELECT file_path AS cohort, chrom::VARCHAR AS chrom, sample_idx, sample_idx AS fid, name AS iid
FROM (
    SELECT file_path, unnest(names[10:]) AS name, unnest(range(len(names) - 9)) AS sample_idx
    FROM vcf_headers
)
CROSS JOIN range(1, 23) autosomes (chrom)
