"""Score standardization and metrics for how well scores and their weights predict disease.

Window partitions hold one cohort's scores for one list, so their size is bounded by the cohort's
sample count regardless of the number of variants scored.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    first,
    floor,
    log,
    pmod,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from genotally.analysis.subjects import is_case, is_control, with_group_counts
from genotally.operators.cohorts import join_subjects
from genotally.operators.matching import used_weights
from genotally.operators.records import RECORD_SITE, with_calls
from genotally.runtime.scratch import checkpoint
from genotally.schemas import RECORD

MIN_SCORE_STDDEV = 1e-9
"""Standard deviations below this threshold are treated as floating-point noise."""

_SCORE_GROUP_KEYS = ("cohort", "list_name")
_PERSONS_PER_BLOCK = 2048


def with_z_scores(scores: DataFrame) -> DataFrame:
    """Add `z_score` within each cohort and list, or null if the group's scores are constant."""
    window = Window.partitionBy(*_SCORE_GROUP_KEYS)
    stddev = stddev_samp("score_sum").over(window)
    z_score = try_divide(col("score_sum") - avg("score_sum").over(window), stddev)
    return scores.withColumn("z_score", when(stddev >= MIN_SCORE_STDDEV, z_score))


def with_risk_ranks(scores: DataFrame, high_risk_percent: int = 5) -> DataFrame:
    """Add `risk_rank` (highest score first), `percentile` and `high_risk` (including ties)."""
    window = Window.partitionBy(*_SCORE_GROUP_KEYS)
    n_persons = count("*").over(window)
    rank = F.rank().over(window.orderBy(_rounded_score().desc())).cast("long")
    return scores.withColumns(
        {
            "risk_rank": rank,
            "percentile": 100 * (n_persons - rank + 1) / n_persons,
            "high_risk": rank <= ceil(n_persons * high_risk_percent / 100),
        }
    )


def compute_score_correlations(scores: DataFrame) -> DataFrame:
    """Compute the score `correlation` and `n_persons` for each cohort and pair of lists.

    Uses matrix multiplication on blocks of persons to avoid creating a row per person and pair.
    """
    n_blocks = ceil(
        count("*").over(Window.partitionBy(*_SCORE_GROUP_KEYS)) / _PERSONS_PER_BLOCK
    )
    return (
        with_z_scores(scores)
        .withColumn("block", pmod(xxhash64("fid", "iid"), n_blocks))
        .select(*_SCORE_GROUP_KEYS, "block", "fid", "iid", "z_score")
        .groupBy("cohort", "block")
        .applyInPandas(
            _cross_products,
            "cohort string, list_a string, list_b string, n long, product double",
        )
        .groupBy("cohort", "list_a", "list_b")
        .agg(
            F.sum("n").alias("n_persons"),
            try_divide(F.sum("product"), F.sum("n") - 1).alias("correlation"),
        )
    )


def compute_case_control_auc(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the mean case score, mean control score and `auc` per cohort and list.

    `auc` is the fraction of case-control pairs in which the case scores higher, with ties counted
    as 0.5. It is computed from cumulative counts without materializing the pairs.
    """
    case_score = when(is_case(), col("score_sum"))
    control_score = when(is_control(), col("score_sum"))
    cumulative_window = Window.partitionBy(*_SCORE_GROUP_KEYS).orderBy("level")
    controls_below = F.sum("controls").over(cumulative_window) - col("controls") / 2
    n_cases = F.sum("cases")
    n_controls = F.sum("controls")
    return (
        join_subjects(scores, subjects)
        .where(is_case() | is_control())
        .groupBy(*_SCORE_GROUP_KEYS, _rounded_score().alias("level"))
        .agg(
            count(case_score).alias("cases"),
            count(control_score).alias("controls"),
            F.sum(case_score).alias("case_total"),
            F.sum(control_score).alias("control_total"),
        )
        .withColumn("pairs_won", col("cases") * controls_below)
        .groupBy(*_SCORE_GROUP_KEYS)
        .agg(
            n_cases.alias("n_cases"),
            n_controls.alias("n_controls"),
            try_divide(F.sum("case_total"), n_cases).alias("mean_case"),
            try_divide(F.sum("control_total"), n_controls).alias("mean_control"),
            try_divide(F.sum("pairs_won"), n_cases * n_controls).alias("auc"),
        )
    )


def compute_quintile_odds_ratios(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the disease odds ratio per list and `quintile`, relative to the lowest quintile.

    Quintiles are assigned over all persons in each cohort and then pooled. Tied scores share a
    quintile.
    """
    score_window = Window.partitionBy(*_SCORE_GROUP_KEYS)
    n_lower = F.rank().over(score_window.orderBy(_rounded_score())).cast("long") - 1
    quintile = (floor(5 * n_lower / count("*").over(score_window)) + 1).cast("int")
    quintile_window = Window.partitionBy("list_name").orderBy("quintile")
    odds_ratio = try_divide(
        col("n_cases") * first("n_controls").over(quintile_window),
        col("n_controls") * first("n_cases").over(quintile_window),
    )
    return (
        join_subjects(scores.withColumn("quintile", quintile), subjects, "left")
        .groupBy("list_name", "quintile")
        .agg(
            count("*").alias("n_persons"),
            count_if(is_case()).alias("n_cases"),
            count_if(is_control()).alias("n_controls"),
        )
        .withColumn("odds_ratio", odds_ratio)
    )


def replicate_effects(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Estimate each weight's allelic `log_odds` from the study's cases and controls.

    Cohorts with at least one called case and control are pooled by inverse-variance weighting. A
    continuity correction of 0.5 is added to each contingency table cell to handle zero counts.
    """
    matched_weights = checkpoint(used_weights(weights, genotypes))
    allele_counts = with_group_counts(
        with_calls(matched_weights.select(*RECORD_SITE).distinct(), genotypes),
        join_subjects(samples, subjects, "left"),
        case=is_case(),
        control=is_control(),
    )
    case_alt = col("case_alt") + 0.5
    control_alt = col("control_alt") + 0.5
    case_ref = 2 * col("case_called") + 1 - case_alt
    control_ref = 2 * col("control_called") + 1 - control_alt
    sign = when(col("status") == "alt", 1).otherwise(-1)
    log_odds = sign * log(case_alt * control_ref / (case_ref * control_alt))
    precision = 1 / (1 / case_alt + 1 / case_ref + 1 / control_alt + 1 / control_ref)
    return (
        checkpoint(allele_counts)
        .where((col("case_called") > 0) & (col("control_called") > 0))
        .join(matched_weights, list(RECORD))
        .groupBy("line_id", "list_name", "variant_id")
        .agg(
            first("beta").alias("beta"),
            count("*").alias("n_cohorts"),
            (F.sum(precision * log_odds) / F.sum(precision)).alias("log_odds"),
            (1 / sqrt(F.sum(precision))).alias("std_error"),
        )
        .withColumn("z_score", col("log_odds") / col("std_error"))
    )


def _rounded_score() -> Column:
    """Round the score to six decimals, first removing summation error so ties are preserved."""
    return F.round(F.round("score_sum", 11), 6)


def _cross_products(block: pd.DataFrame) -> pd.DataFrame:
    z_scores = block.pivot(index=["fid", "iid"], columns="list_name", values="z_score")
    idx_a, idx_b = np.triu_indices(len(z_scores.columns), 1)
    products = z_scores.to_numpy().T @ z_scores.to_numpy()
    return pd.DataFrame(
        {
            "cohort": block["cohort"].iloc[0],
            "list_a": z_scores.columns[idx_a],
            "list_b": z_scores.columns[idx_b],
            "n": len(z_scores),
            "product": products[idx_a, idx_b],
        }
    )
