-- uses: stream_weight_upserts
SELECT row_number() OVER (ORDER BY list_name, variant_id, effect_allele) AS line_id, *
FROM stream_weight_upserts
