"""Jobs that standardize scores, evaluate them against phenotypes, and train models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from genotally.analysis import evaluation, risk_models
from genotally.analysis.subjects import is_held_out
from genotally.functions.chromosomes import chrom_rank
from genotally.operators.scoring import SCORE_KEY, polygenic_scores
from genotally.queries.common import (
    read_all_score_sets,
    read_scoring_tables,
    artifact_folder,
)
from genotally.runtime.scratch import checkpoint
from genotally.sinks.lists import score_files
from genotally.sinks.publishing import publish
from genotally.sources.tables import read_table, read_tables


def standardize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-cohort z-scores and percentiles, flagging the top five percent."""
    scores = evaluation.with_z_scores(
        polygenic_scores(*read_scoring_tables(spark, data_dir))
    )
    ranked = evaluation.with_risk_ranks(scores)
    return ranked.select(*SCORE_KEY, "z_score", "risk_rank", "percentile", "high_risk")


def score_set_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cohort correlations between scores from different lists and study designs."""
    genotypes, samples, _ = read_scoring_tables(spark, data_dir)
    scores = polygenic_scores(genotypes, samples, read_all_score_sets(spark, data_dir))
    return evaluation.compute_score_correlations(scores)


def score_case_control_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case-control AUC for each weight list and cohort."""
    return evaluation.compute_case_control_auc(
        *_load_scores_and_subjects(spark, data_dir)
    )


def score_quintile_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease odds ratios by within-cohort score quintile, pooled across cohorts."""
    return evaluation.compute_quintile_odds_ratios(
        *_load_scores_and_subjects(spark, data_dir)
    )


def variant_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each listed effect replicates in the study's own cases and controls."""
    subjects = read_table(spark, data_dir, "subjects")
    return evaluation.replicate_effects(*read_scoring_tables(spark, data_dir), subjects)


def fit_risk_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic model per list on score, sex and age; return held-out predictions."""
    features = checkpoint(
        risk_models.build_risk_factors(*_load_scores_and_subjects(spark, data_dir))
    )
    models = risk_models.fit_logistic_models(features.where(~is_held_out()))
    coefficients = publish(
        artifact_folder(spark, output, "models"), coefficients=models
    )["coefficients"]
    predictions = risk_models.with_risk(features.where(is_held_out()), coefficients)
    return predictions.select("list_name", "subject_id", "cohort", "risk")


def learn_effect_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ridge weights on the training cases and controls, and write them as a score file."""
    tables = read_tables(spark, data_dir, "genotypes", "shard_samples", "subjects")
    weights = risk_models.fit_ridge_weights(*tables, trains=~is_held_out())
    weight_list = weights.withColumn("list_name", lit("learned"))
    sort_keys = [chrom_rank(), "pos", "variant_id"]
    publish(
        artifact_folder(spark, output, "weights"),
        score_files(weight_list, order=sort_keys),
    )
    return weights.select("variant_id", "effect_allele", "beta")


def _load_scores_and_subjects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = polygenic_scores(*read_scoring_tables(spark, data_dir))
    return scores, read_table(spark, data_dir, "subjects")
