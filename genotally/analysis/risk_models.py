"""Disease risk models trained on the study's own cases and controls."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, get, lit, when, zeroifnull

from genotally.analysis.evaluation import with_z_scores
from genotally.analysis.study_matrix import StudyMatrix, deduplicate_variants
from genotally.analysis.subjects import is_case, is_control
from genotally.functions.variants import canonical_id
from genotally.operators.cohorts import join_subjects
from genotally.runtime.cells import centered_calls
from genotally.runtime.scratch import checkpoint

RISK_FACTORS = ("constant", "z_score", "male", "decades_over_60")

_NEWTON_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100
_RIDGE_TOLERANCE = 1e-6


def build_risk_factors(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build each subject's `RISK_FACTORS` for every list whose scores vary within their cohort."""
    standardized = with_z_scores(scores).where(col("z_score").isNotNull())
    return join_subjects(standardized, subjects).select(
        "list_name",
        "subject_id",
        "cohort",
        "phenotype",
        lit(1.0).alias("constant"),
        "z_score",
        when(col("sex") == 1, 1.0).otherwise(0.0).alias("male"),
        zeroifnull((col("age_years") - 60.0) / 10).alias("decades_over_60"),
    )


def fit_logistic_models(factors: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge-penalized logistic model per list, with `coefficients` in `RISK_FACTORS` order.

    Only cases and controls are used for training. All lists are fitted together: each Newton step
    is a single aggregation that returns a gradient and a Hessian per list.
    """
    spark = factors.sparkSession
    n_factors = len(RISK_FACTORS)
    training = factors.where(is_case() | is_control())
    risk = col("risk")
    features = [col(name) for name in RISK_FACTORS]
    gradient = array(*(F.sum((risk - is_case().cast("int")) * x) for x in features))
    hessian = array(
        *(F.sum(risk * (1 - risk) * x * y) for x in features for y in features)
    )

    def build_models_df(list_names: list[str], coefficients: np.ndarray) -> DataFrame:
        schema = pa.schema(
            {"list_name": pa.string(), "coefficients": pa.list_(pa.float64())}
        )
        return spark.createDataFrame(
            pa.table([list_names, coefficients.tolist()], schema=schema)
        )

    list_names = sorted(
        row.list_name for row in training.select("list_name").distinct().collect()
    )
    coefficients = np.zeros((len(list_names), n_factors))
    for _ in range(_MAX_NEWTON_STEPS):
        predictions = with_risk(training, build_models_df(list_names, coefficients))
        sums = sorted(predictions.groupBy("list_name").agg(gradient, hessian).collect())
        gradients = (
            np.reshape([row[1] for row in sums], (-1, n_factors))
            + penalty * coefficients
        )
        hessians = np.reshape([row[2] for row in sums], (-1, n_factors, n_factors))
        steps = np.linalg.solve(
            hessians + penalty * np.eye(n_factors), gradients[..., None]
        )
        coefficients -= steps[..., 0]
        if (np.abs(steps) < _NEWTON_TOLERANCE).all():
            return build_models_df(list_names, coefficients)
    raise ArithmeticError(
        f"The risk models did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def with_risk(factors: DataFrame, models: DataFrame) -> DataFrame:
    """Add the `risk` predicted by each row's model, or 0.5 for a list without a model."""
    log_odds = sum(
        get("coefficients", i) * col(name) for i, name in enumerate(RISK_FACTORS)
    )
    risk = 1 / (1 + exp(-zeroifnull(log_odds)))
    return factors.join(models, "list_name", "left").select(
        *factors.columns, risk.alias("risk")
    )


def fit_ridge_weights(
    genotypes: DataFrame, samples: DataFrame, subjects: DataFrame, trains: Column
) -> DataFrame:
    """Jointly fit a `beta` for the ALT allele of every passing autosomal variant.

    Runs ridge regression on the cases and controls that satisfy the `trains` predicate, with the
    number of variants as the penalty. Calls and phenotypes are centered within each cohort to avoid
    confounding by ancestry. There are far fewer persons than variants, so the dual problem is
    solved for one coefficient per person, from which each task derives its variants' betas.
    """
    matrix = StudyMatrix.build(deduplicate_variants(genotypes), genotypes, samples)
    outcome = col("phenotype") - avg("phenotype").over(Window.partitionBy("cohort"))
    training = (
        join_subjects(matrix.persons, subjects)
        .where(trains & (is_case() | is_control()))
        .select("place", outcome.alias("outcome"))
        .toArrow()
    )
    training_mask, outcomes = np.zeros((2, matrix.n_persons, 1))
    training_mask[training["place"].to_numpy()] = 1
    outcomes[training["place"].to_numpy(), 0] = training["outcome"].to_numpy()

    center_calls = partial(_center_by_cohort, matrix.cohort_sizes)
    gram_matvec = matrix.similarity(center_calls)
    penalty = max(1, matrix.n_variants)
    dual_coefs = _solve_conjugate_gradient(
        lambda v: training_mask * gram_matvec(v) + penalty * v, outcomes
    )
    return checkpoint(
        matrix.project(center_calls, dual_coefs[:, 0]).select(
            "chrom",
            "pos",
            canonical_id().alias("variant_id"),
            col("alt_allele").alias("effect_allele"),
            col("value").alias("beta"),
        )
    )


def _center_by_cohort(cohort_sizes: tuple[int, ...], calls: np.ndarray) -> np.ndarray:
    calls_by_cohort = np.split(calls, np.cumsum(cohort_sizes[:-1], dtype=int), axis=1)
    return np.hstack([centered_calls(cohort_calls) for cohort_calls in calls_by_cohort])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite linear system using only matrix-vector products."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while np.linalg.norm(residual) > _RIDGE_TOLERANCE * np.linalg.norm(rhs):
        product = matvec(direction)
        residual_norm_sq = np.vdot(residual, residual)
        step = residual_norm_sq / np.vdot(direction, product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual + np.vdot(residual, residual) / residual_norm_sq * direction
        )
    return solution
