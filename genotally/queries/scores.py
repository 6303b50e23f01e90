"""Jobs that compute polygenic scores and score breakdowns from the genotypes as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from genotally.analysis import breakdowns
from genotally.analysis.quality import well_measured
from genotally.functions.packed import pack_genotypes
from genotally.operators import matching
from genotally.operators.revisions import apply_revisions
from genotally.operators.scoring import SCORE_KEY, polygenic_scores
from genotally.plans.deliveries import score_deliveries
from genotally.plans.score_table import ScoreTable
from genotally.plans.stages import score_stage
from genotally.queries.common import (
    read_scoring_tables,
    create_scratch_run,
    artifact_folder,
    read_study_weights,
    variant_listing,
)
from genotally.runtime.scratch import checkpoint, scratch_folder, scratch_table
from genotally.schemas import RECORD, VARIANT
from genotally.sinks.lists import id_list_files
from genotally.sinks.publishing import publish
from genotally.sinks.run_folder import RunFolder
from genotally.sources.archives import unpack_archive
from genotally.sources.results import read_count_matrices, read_scores
from genotally.sources.tables import read_table, read_tables


def score_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every person's score for every list, with variants used and match counts."""
    return read_scores(_published(spark, data_dir, "scores"))


def export_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a person-by-variant matrix of effect-allele counts for each cohort and list."""
    return read_count_matrices(_published(spark, data_dir, "counts"))


def extract_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autosomal records whose variant ID appears in any weight list."""
    genotypes, _, weights = read_scoring_tables(spark, data_dir)
    return variant_listing(matching.extract_variants(genotypes, weights))


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weight line's match status per cohort, including the reason if skipped."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    return matching.weight_statuses(weights, genotypes, samples).select(
        "cohort",
        "line_id",
        "list_name",
        "variant_id",
        "status",
        "record_id",
        "effect_freq",
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used and skipped weights and the fraction of effect covered, per cohort and list."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    return matching.match_counts(
        weights, matching.join_weights_to_variants(weights, genotypes), samples
    )


def scored_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct variants used in scoring for each cohort and list."""
    genotypes, _, weights = read_scoring_tables(spark, data_dir)
    return matching.used_variants(matching.join_weights_to_variants(weights, genotypes))


def score_without_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from observed calls only, averaged over each person's called alleles."""
    return polygenic_scores(*read_scoring_tables(spark, data_dir), mean_impute=False)


def score_from_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from dosages where available, preserving uncertainty that hard calls lose."""
    return polygenic_scores(*read_scoring_tables(spark, data_dir), use_dosages=True)


def quality_filtered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores excluding non-passing, poorly imputed, low-call-rate or very rare variants."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    passing_qc = well_measured(matching.extract_variants(genotypes, weights))
    packed = scratch_table(
        pack_genotypes(passing_qc.select(*RECORD, *VARIANT, "variant_id", "gt"))
    )
    return polygenic_scores(packed, samples, weights)


def shared_variant_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score with only the weights usable in every cohort, and write their variant IDs per list."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    shared = checkpoint(matching.shared_weights(weights, genotypes, samples))
    variant_ids = shared.select("list_name", "variant_id").distinct()
    file_name = concat("list_name", lit(".shared.txt"))
    list_names = weights.select("list_name").distinct()
    publish(
        artifact_folder(spark, output, "shared"),
        id_list_files(variant_ids, file_name, list_names),
    )
    return polygenic_scores(genotypes, samples, shared)


def score_vcf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores for the samples in the raw VCF deliveries, treating each file as a cohort."""
    return _delivery_scores(spark, data_dir, use_dosages=False)


def score_vcf_dosages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores like `score_vcf_files`, but use dosages where available."""
    return _delivery_scores(spark, data_dir, use_dosages=True)


def rescore_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores, apply the weight revisions, and return the old and new scores."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    table = ScoreTable(scratch_folder(spark, "scores"), genotypes, samples)
    table.create(weights)
    return table.update(
        apply_revisions(weights, read_table(spark, data_dir, "weight_revisions"))
    )


def chromosome_partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's partial scores by chromosome."""
    n_filled = (col("n_weights") - col("n_observed")).alias("n_filled")
    partial_scores = breakdowns.compute_scores_by_chromosome(
        *read_scoring_tables(spark, data_dir)
    )
    return partial_scores.select(
        *SCORE_KEY, "chrom", "n_weights", n_filled, "score_sum"
    )


def region_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's pathway scores from the variants in each region set."""
    regions = read_table(spark, data_dir, "target_regions")
    partial_scores = breakdowns.compute_scores_by_region_set(
        *read_scoring_tables(spark, data_dir), regions
    )
    return partial_scores.select(*SCORE_KEY, "region_set", "n_weights", "score_sum")


def p_value_threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from the study table at multiple p-value thresholds."""
    genotypes, samples, _ = read_scoring_tables(spark, data_dir)
    return breakdowns.compute_scores_by_threshold(
        genotypes, samples, read_study_weights(spark, data_dir)
    )


def effect_allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-person effect-allele counts and the imputed value, by cohort and used weight."""
    return breakdowns.compute_effect_counts(*read_scoring_tables(spark, data_dir))


def top_contributing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five weights that raise each person's score most above the cohort mean."""
    return breakdowns.get_top_contributions(
        *read_scoring_tables(spark, data_dir)
    ).select(
        *SCORE_KEY,
        "contribution_rank",
        "line_id",
        "variant_id",
        "effect_count",
        "contribution"
    )


def _published(spark: SparkSession, data_dir: str, product: str) -> RunFolder:
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    run = create_scratch_run(samples)
    run.publish(score_stage(genotypes, samples, weights, run.cohort_table(), [product]))
    return run


def _delivery_scores(
    spark: SparkSession, data_dir: str, use_dosages: bool
) -> DataFrame:
    archive, weights = read_tables(spark, data_dir, "vcf_lines", "weight_lists")
    folder = scratch_folder(spark, "scores")
    return score_deliveries(
        spark, [unpack_archive(archive)], weights, folder, use_dosages
    )
