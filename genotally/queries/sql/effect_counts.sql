-- Each person's count d of each used weight's effect allele, from calls and from dosages.
-- uses: matched_lines, person_calls
SELECT
    *,
    coalesce(avg(d) OVER weight, 1) AS mean_d,
    beta * coalesce(d, avg(d) OVER weight, 1) AS term,
    beta * coalesce(dosage_d, avg(dosage_d) OVER weight, 1) AS dosage_term
FROM (
    SELECT
        *,
        if(status = 'alt', alt_copies, 2 - alt_copies) AS d,
        coalesce(if(status = 'alt', dosage, 2 - dosage), d) AS dosage_d
    FROM matched_lines JOIN person_calls USING (cohort, record_id)
    WHERE status IN ('alt', 'ref')
)
WINDOW weight AS (PARTITION BY cohort, list_name, line_id)
