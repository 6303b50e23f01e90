SELECT line_id, 'study' AS list_name, snp AS variant_id, effect_allele, beta_all_studies AS beta
FROM wide_weights
