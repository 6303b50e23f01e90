-- Each person's sums per chromosome, with dosages in the steps that binary file sets keep.
-- uses: person_calls
SELECT
    cohort,
    chrom,
    fid,
    iid,
    count(*) AS n_variants,
    count(alt_copies) AS n_called,
    sum(alt_copies) AS alt_count,
    sum(coalesce(round_even(dosage * 16384, 0) / 16384, alt_copies)) AS dosage_sum
FROM person_calls JOIN (SELECT record_id, chrom FROM genotypes) USING (record_id)
GROUP BY ALL
