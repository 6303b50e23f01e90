SELECT * FROM target_regions WHERE region_set = 'gene_panel'
