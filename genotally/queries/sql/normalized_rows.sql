-- Left-alignment one base at a time, as published, and then the trim of the shared start.
-- uses: check_ref_alleles
WITH RECURSIVE steps AS (
    SELECT record_id, contig, 0 AS step, g.pos, upper(ref_allele) AS ref, upper(alt_allele) AS alt,
        ref <> alt AND ref || alt SIMILAR TO '[ACGT]+' AS plain
    FROM genotypes g JOIN check_ref_alleles USING (record_id)
    WHERE status = 'ok'
    UNION ALL
    SELECT record_id, contig, step + 1, pos - len(added),
        added || ref[:-2], added || alt[:-2], plain
    FROM (
        SELECT
            s.*,
            if(least(len(ref), len(alt)) > 1, '',
                rpad(upper(concat(bases[pos - start_pos])), 1, 'N'))
                AS added
        FROM steps s
        LEFT JOIN genome_tiles t ON t.contig = s.contig AND start_pos = pos - 1 - (pos - 2) % 240
        WHERE plain AND ref[-1] = alt[-1] AND (pos > 1 OR least(len(ref), len(alt)) > 1)
    )
),
shifted AS (
    SELECT
        *,
        len([n FOR n IN range(1, least(len(ref), len(alt))) IF plain AND ref[:n] = alt[:n]]) AS cut
    FROM (FROM steps QUALIFY step = max(step) OVER (PARTITION BY record_id))
)
SELECT g.* REPLACE (
    s.pos + cut AS pos,
    ref[cut + 1:] AS ref_allele,
    alt[cut + 1:] AS alt_allele,
    concat_ws(':', 'chr' || chrom, s.pos + cut, ref[cut + 1:], alt[cut + 1:]) AS variant_id
)
FROM genotypes g JOIN shifted s USING (record_id)
