"""Table schemas and the key columns shared by the library's operators.

Positions are 1-based and intervals include both ends. A *shard* is one chromosome of one cohort.
`gt[i]` and `ds[i]` of a genotype row belong to the sample with `sample_idx = i` in the row's shard;
`gt` is the ALT allele count, `ds` is the dosage (expected count), and null means missing.
`record_id` identifies a row within its cohort and, like `line_id`, preserves source order.

Published stages store `gt` and `ds` in packed format (see `functions.packed`). Operators accept
both the array and packed formats.
"""

SHARD = ("cohort", "chrom")
PERSON = ("cohort", "fid", "iid")
RECORD = ("cohort", "record_id")
VARIANT = ("chrom", "pos", "ref_allele", "alt_allele")
TRAITS = ("pat", "mat", "sex", "phenotype")
WEIGHT = ("list_name", "variant_id", "effect_allele")

_VARIANT_FIELDS = (
    "record_id bigint, cohort string, chrom string, pos bigint, variant_id string, "
    "ref_allele string, alt_allele string, filter_status string, info string"
)
GENOTYPES = (
    f"{_VARIANT_FIELDS}, gt array<tinyint>, ds array<float>, called_at timestamp"
)
PACKED_GENOTYPES = f"{_VARIANT_FIELDS}, gt string, ds binary, called_at timestamp"
SHARD_SAMPLES = "cohort string, chrom string, sample_idx int, fid string, iid string"
SAMPLES_WITH_TRAITS = f"{SHARD_SAMPLES}, pat string, mat string, sex int, phenotype int"
SUBJECTS = (
    "subject_id bigint, cohort string, fid string, iid string, pat string, mat string, "
    "sex int, phenotype int, age_years int"
)
WEIGHT_LISTS = "line_id bigint, list_name string, variant_id string, effect_allele string, beta double"
WIDE_WEIGHTS = (
    "line_id bigint, snp string, effect_allele string, beta_all_studies double, "
    "beta_case_control double, beta_biobank double, p_value double"
)
WEIGHT_REVISIONS = (
    "revision_id bigint, list_name string, variant_id string, effect_allele string, "
    "beta double, change_kind string, revised_at timestamp"
)
TARGET_REGIONS = "region_id bigint, region_set string, chrom string, start_pos bigint, end_pos bigint"
GENOME_TILES = "contig string, start_pos bigint, bases string"
CONTIG_INDEX = (
    "contig string, n_bases bigint, byte_offset bigint, line_bases int, line_width int, "
    "line_no bigint"
)
FILE_LINES = "file_path string, line_no bigint, line_text string"
SCORES = (
    "cohort string, list_name string, fid string, iid string, allele_ct bigint, denom bigint, "
    "named_allele_dosage_sum bigint, score_avg double, score_sum double"
)

TABLES = {
    "genotypes": GENOTYPES,
    "shard_samples": SHARD_SAMPLES,
    "subjects": SUBJECTS,
    "weight_lists": WEIGHT_LISTS,
    "wide_weights": WIDE_WEIGHTS,
    "weight_revisions": WEIGHT_REVISIONS,
    "target_regions": TARGET_REGIONS,
    "genome_tiles": GENOME_TILES,
    "contig_index": CONTIG_INDEX,
    "vcf_lines": FILE_LINES,
    "text_lines": FILE_LINES,
}
