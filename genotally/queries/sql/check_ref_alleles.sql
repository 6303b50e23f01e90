WITH placed AS (
    SELECT
        record_id,
        cohort,
        pos,
        upper(ref_allele) AS ref,
        upper(alt_allele) AS alt,
        CASE
            WHEN NOT (SELECT starts_with(contig, 'chr')
            FROM contig_index WHERE line_no = 1) THEN chrom
            WHEN chrom SIMILAR TO '[1-9]|1[0-9]|2[0-2]|X|Y' THEN 'chr' || chrom
            WHEN chrom IN ('M', 'MT') THEN 'chrM'
            ELSE chrom
        END AS contig
    FROM genotypes
),
texts AS (
    SELECT record_id, string_agg(upper(bases[place - start_pos + 1]), '' ORDER BY place) AS text
    FROM (SELECT record_id, contig, unnest(range(pos, pos + len(ref))) AS place FROM placed) p
    JOIN genome_tiles t ON t.contig = p.contig AND start_pos = place - (place - 1) % 240
    WHERE place >= 1
    GROUP BY record_id
)
SELECT
    record_id,
    cohort,
    contig,
    pos,
    if(len(text) = len(ref), text, NULL) AS genome_ref,
    CASE
        WHEN genome_ref IS NULL AND contig NOT IN (SELECT contig FROM contig_index)
            THEN 'unknown_contig'
        WHEN genome_ref IS NULL THEN 'uncovered'
        WHEN genome_ref = ref THEN 'ok'
        WHEN genome_ref = alt AND ref || alt SIMILAR TO '[ACGT]{2}' THEN 'swapped'
        ELSE 'mismatch'
    END AS status
FROM placed LEFT JOIN texts USING (record_id)
