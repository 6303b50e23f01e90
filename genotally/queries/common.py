"""Input readers and output helpers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from genotally.functions.packed import pack_genotypes
from genotally.operators.cohorts import cohort_names
from genotally.operators.weights import unpivot_weights
from genotally.runtime import storage
from genotally.runtime.scratch import scratch_folder
from genotally.sinks.run_folder import RunFolder
from genotally.sources.tables import read_table, read_tables

STUDY_SCORE_SETS = {
    "beta_all_studies": "wide_all_studies",
    "beta_case_control": "wide_case_control",
    "beta_biobank": "wide_biobank",
}
"""Maps each beta column of `wide_weights` to its score set name."""


def read_scoring_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the genotype, sample and weight list tables."""
    return read_tables(spark, data_dir, "genotypes", "shard_samples", "weight_lists")


def read_all_score_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the weight lists with the unpivoted study table, adding a `source` column."""
    weight_lists, wide_weights = read_tables(
        spark, data_dir, "weight_lists", "wide_weights"
    )
    study_sets = unpivot_weights(wide_weights, "snp", STUDY_SCORE_SETS)
    return weight_lists.withColumn(
        "source", concat(lit("lists/"), "list_name")
    ).unionByName(study_sets.withColumn("source", lit("tables/wide")))


def read_study_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study table as one weight list, with the all-studies betas and their `p_value`."""
    return read_table(spark, data_dir, "wide_weights").select(
        "line_id",
        lit(STUDY_SCORE_SETS["beta_all_studies"]).alias("list_name"),
        col("snp").alias("variant_id"),
        "effect_allele",
        col("beta_all_studies").alias("beta"),
        "p_value",
    )


def create_scratch_run(*tables: DataFrame) -> RunFolder:
    """Create an empty scratch run folder for all cohorts in `tables`."""
    spark = tables[0].sparkSession
    return RunFolder(spark, scratch_folder(spark, "run"), cohort_names(*tables))


def artifact_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for a job artifact: under `output` if set, otherwise a scratch folder."""
    return (
        f"{storage.qualify(output)}/{name}" if output else scratch_folder(spark, name)
    )


def with_calls_text(genotypes: DataFrame) -> DataFrame:
    """Replace `gt` with `calls`, encoded as one character per call: 0, 1, 2, or `.` for missing."""
    return pack_genotypes(genotypes).withColumnRenamed("gt", "calls")


def variant_listing(genotypes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each row's identifying columns, any `extra_cols`, and its calls as text."""
    id_cols = [
        "record_id",
        "cohort",
        "chrom",
        "pos",
        "variant_id",
        "ref_allele",
        "alt_allele",
    ]
    return with_calls_text(genotypes).select(*id_cols, *extra_cols, "calls")
