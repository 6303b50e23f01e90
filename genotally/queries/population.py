"""Population structure jobs: linkage disequilibrium (LD), kinship and ancestry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genotally.analysis import ancestry, kinship, linkage
from genotally.analysis.shrinkage import shrink_effects
from genotally.analysis.subjects import is_held_out
from genotally.operators.cohorts import distinct_persons, join_subjects
from genotally.operators.matching import first_record_per_variant, shared_weights
from genotally.operators.scoring import polygenic_scores
from genotally.queries.common import (
    read_scoring_tables,
    artifact_folder,
    read_study_weights,
)
from genotally.runtime.jobs import run_concurrently
from genotally.runtime.scratch import checkpoint
from genotally.sinks.lists import score_files
from genotally.sinks.publishing import publish
from genotally.sources.tables import read_table, read_tables


def linked_weight_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby variants in the study table that are in strong LD."""
    genotypes = read_table(spark, data_dir, "genotypes")
    return linkage.find_linked_pairs(
        first_record_per_variant(genotypes, read_study_weights(spark, data_dir)),
        genotypes,
    )


def clump_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clump the study table by LD into independent index variants for each cohort."""
    return linkage.clump(
        read_table(spark, data_dir, "genotypes"), read_study_weights(spark, data_dir)
    )


def linkage_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the study table's variants into LD blocks to count distinct signals."""
    genotypes = read_table(spark, data_dir, "genotypes")
    return linkage.find_ld_blocks(genotypes, read_study_weights(spark, data_dir))


def shrink_weights_for_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shrink the study's effects for LD per cohort; write nonzero effects to `<cohort>.score`."""
    genotypes = read_table(spark, data_dir, "genotypes")
    effects = checkpoint(shrink_effects(genotypes, read_study_weights(spark, data_dir)))
    nonzero_effects = effects.where(col("beta") != 0).withColumn(
        "list_name", col("cohort")
    )
    publish(artifact_folder(spark, output, "weights"), score_files(nonzero_effects))
    return effects


def kinship_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples and first-degree relatives, which would inflate a score's accuracy."""
    return kinship.find_related_pairs(
        *read_tables(spark, data_dir, "genotypes", "shard_samples")
    )


def related_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign family groups and select each group's best-genotyped member for evaluation."""
    return kinship.assign_family_groups(
        *read_tables(spark, data_dir, "genotypes", "shard_samples")
    )


def genotype_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top four ancestry principal components for every person."""
    tables = read_tables(spark, data_dir, "genotypes", "shard_samples")
    return ancestry.compute_principal_components(*tables)


def ancestry_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ancestry-adjusted scores from shared variants, on a common scale across cohorts."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    shared = shared_weights(weights, genotypes, samples)
    scores, components = run_concurrently(
        spark,
        [
            lambda: polygenic_scores(genotypes, samples, checkpoint(shared)),
            lambda: checkpoint(
                ancestry.compute_principal_components(genotypes, samples)
            ),
        ],
    )
    return ancestry.adjust_for_ancestry(scores, components)


def predict_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a cohort classifier; return its predictions for the held-out subjects."""
    genotypes, samples, subjects = read_tables(
        spark, data_dir, "genotypes", "shard_samples", "subjects"
    )
    enrolled = checkpoint(join_subjects(distinct_persons(samples), subjects))
    model = ancestry.fit_cohort_model(
        genotypes, samples, enrolled.where(~is_held_out())
    )
    saved_model = ancestry.CohortModel(
        **publish(artifact_folder(spark, output, "model"), **model._asdict())
    )
    return (
        ancestry.predict_cohorts(genotypes, samples, saved_model)
        .join(enrolled.where(is_held_out()), ["cohort", "fid", "iid"])
        .select("subject_id", "cohort", "predicted_cohort", "confidence")
    )
