-- The rows with one call per person of the cohort.
-- uses: person_calls
SELECT record_id, cohort, chrom, pos, variant_id, ref_allele, alt_allele, calls
FROM genotypes
JOIN (
    SELECT record_id, string_agg(coalesce(alt_copies::VARCHAR, '.'), '' ORDER BY fid, iid) AS calls
    FROM person_calls
    GROUP BY record_id
) USING (record_id)
