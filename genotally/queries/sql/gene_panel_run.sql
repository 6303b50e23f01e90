-- uses: target_regions = gene_panel_regions
-- uses: run_without_score_files
SELECT * FROM run_without_score_files
