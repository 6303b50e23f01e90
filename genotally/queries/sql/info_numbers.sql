-- R2 and MAF of the imputed rows.
WITH entries AS (
    SELECT
        cohort,
        [e[4:] FOR e IN string_split(info, ';') IF starts_with(e, 'R2=')][1] AS r2,
        [e[5:] FOR e IN string_split(info, ';') IF starts_with(e, 'MAF=')][1] AS maf,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM genotypes
    WHERE contains(info, 'IMPUTED')
)
SELECT
    cohort,
    if(regexp_full_match(r2, number) AND isfinite(try(r2::DOUBLE)), r2::DOUBLE, NULL) AS r2,
    if(regexp_full_match(maf, number) AND isfinite(try(maf::DOUBLE)), maf::DOUBLE, NULL) AS maf
FROM entries
