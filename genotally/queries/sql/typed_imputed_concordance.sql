-- uses: tagged_rows
WITH spelled AS (SELECT *, [upper(ref_allele), upper(alt_allele)] AS alleles FROM tagged_rows),
pairs AS (
    SELECT
        t.record_id AS typed_record_id,
        i.record_id AS imputed_record_id,
        cohort,
        chrom,
        pos,
        t.alleles <> i.alleles AS swapped,
        [if(t.alleles = i.alleles, c[1], 2 - c[1]) = c[2] FOR c IN list_zip(t.gt, i.gt)] AS agrees
    FROM spelled t JOIN spelled i USING (cohort, chrom, pos)
    WHERE NOT t.imputed AND i.imputed AND t.alleles IN (i.alleles, list_reverse(i.alleles))
)
SELECT
    * EXCLUDE (agrees),
    list_count(agrees) AS n_compared,
    len([a FOR a IN agrees IF a]) AS n_agree,
    n_agree / nullif(n_compared, 0) AS concordance
FROM pairs
