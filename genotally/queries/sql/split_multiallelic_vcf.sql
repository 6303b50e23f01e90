-- uses: vcf_records
WITH alts AS (
    SELECT
        *,
        len(string_split(t[5], ',')) AS n_alts,
        unnest(string_split(t[5], ',')) AS alt_allele,
        generate_subscripts(string_split(t[5], ','), 1)::INTEGER AS alt_index,
        [
            if(e SIMILAR TO '(0|[1-9][0-9]*)([/|](0|[1-9][0-9]*))?',
                regexp_split_to_array(e, '[/|]')::DOUBLE[], NULL)
            FOR e IN entries
        ] AS numbers
    FROM vcf_records
    WHERE well_formed
)
SELECT
    file_path,
    line_no,
    alt_index,
    regexp_replace(t[1], '^chr', '') AS chrom,
    t[2]::BIGINT AS pos,
    t[4] AS ref_allele,
    alt_allele,
    array_to_string([
        if(greatest(n[1], n[-1]) <= n_alts,
            ((n[1] = alt_index)::INTEGER + (n[-1] = alt_index)::INTEGER)::VARCHAR, '.')
        FOR n IN numbers
    ], '') AS calls
FROM alts
