"""Quality control jobs for variants, samples and whole releases."""

from pyspark.sql import DataFrame, SparkSession

from genotally.analysis import quality, releases
from genotally.functions.chromosomes import is_autosome
from genotally.queries.common import with_calls_text
from genotally.sources.tables import read_table, read_tables

_RECORD_COLUMNS = ("record_id", "cohort", "variant_id")


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each autosomal record's cohort allele frequency, used to impute missing calls."""
    frequencies = quality.with_frequencies(
        read_table(spark, data_dir, "genotypes").where(is_autosome())
    )
    return frequencies.select(
        *_RECORD_COLUMNS, "n_called", "alt_count", "alt_freq", "minor_freq"
    )


def variant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genotype counts, call rate and Hardy-Weinberg chi-square per autosomal record."""
    metrics = quality.with_variant_quality(read_table(spark, data_dir, "genotypes"))
    return metrics.where(is_autosome()).select(
        *_RECORD_COLUMNS,
        "n_hom_ref",
        "n_het",
        "n_hom_alt",
        "n_missing",
        "call_rate",
        "hwe_chi_square"
    )


def dosage_to_hard_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert dosages to hard calls and compare them with the original calls."""
    hard_calls = quality.recall_from_dosages(read_table(spark, data_dir, "genotypes"))
    return with_calls_text(hard_calls).select(
        *_RECORD_COLUMNS, "calls", "n_called", "n_lost", "n_gained"
    )


def sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-person call rate and heterozygosity to detect failed or contaminated samples."""
    metrics = quality.person_quality(
        *read_tables(spark, data_dir, "genotypes", "shard_samples")
    )
    count_cols = ["n_variants", "n_called", "n_het"]
    return metrics.select(
        "cohort", "fid", "iid", *count_cols, "call_rate", "expected_het", "inbreeding"
    )


def imputation_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize imputation quality by cohort and allele frequency bin, with subtotals."""
    return quality.imputation_summary(read_table(spark, data_dir, "genotypes"))


def approx_imputation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate imputation quality quantiles per cohort to help choose a threshold."""
    quantiles = quality.imputation_quantiles(read_table(spark, data_dir, "genotypes"))
    return quantiles.select("cohort", "percent", "n_values", "r2")


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct variants per shard, cohort, chromosome and overall."""
    return releases.estimate_distinct_variants(read_table(spark, data_dir, "genotypes"))


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of passing variants for every pair of cohorts."""
    return releases.estimate_cohort_overlap(read_table(spark, data_dir, "genotypes"))


def cohort_frequency_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's frequency divergence between cohorts, which shifts their scores."""
    return releases.compute_frequency_divergence(
        read_table(spark, data_dir, "genotypes")
    )
