"""Genetic ancestry: principal component analysis, score adjustment and cohort prediction."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from genotally.analysis.evaluation import MIN_SCORE_STDDEV
from genotally.analysis.study_matrix import StudyMatrix, get_shared_variants
from genotally.analysis.subjects import with_group_counts
from genotally.functions.variants import canonical_id
from genotally.operators.cohorts import cross_join_cohorts, distinct_persons
from genotally.operators.records import filter_passing_autosomes, with_calls
from genotally.operators.scoring import SCORE_KEY, weighted_sums, with_terms
from genotally.runtime.cells import MISSING, row_means
from genotally.runtime.scratch import checkpoint
from genotally.schemas import PERSON, VARIANT

_RESIDUAL_TOLERANCE = 1e-7
_SEARCH_BLOCK_SIZE = 8
_MAX_BASIS_BLOCKS = 8
_MAX_BASIS_VALUES = 2**26


def compute_principal_components(
    genotypes: DataFrame,
    samples: DataFrame,
    n_components: int = 4,
    min_minor_freq: float = 0.05,
) -> DataFrame:
    """Return each person's `coordinate` on each top principal `component`, with its `eigenvalue`.

    The components are unit eigenvectors of the genetic relationship matrix, built from the
    standardized calls of common variants present in every cohort. The result is empty if there are
    fewer than `n_components` such variants.
    """
    n_alleles = 2 * col("n_called")
    alt_count = col("alt_count")
    is_common = (
        try_divide(least(alt_count, n_alleles - alt_count), n_alleles) >= min_minor_freq
    )
    matrix = StudyMatrix.build(
        get_shared_variants(genotypes, samples), genotypes, samples
    )
    matrix = matrix.where(is_common & (alt_count > 0) & (alt_count < n_alleles))

    eigenvalues = np.zeros(0)
    eigenvectors = np.zeros((matrix.n_persons, 0))
    if matrix.n_variants >= n_components:
        eigenvalues, eigenvectors = compute_top_eigenpairs(
            matrix.similarity(_standardize_calls), matrix.n_persons, n_components
        )
    person_idx, component_idx = np.indices(eigenvectors.shape).reshape(2, -1)
    coordinates = pa.table(
        {
            "place": person_idx,
            "component": (component_idx + 1).astype(np.int32),
            "eigenvalue": eigenvalues[component_idx] / max(1, matrix.n_variants),
            "coordinate": eigenvectors.ravel(),
        }
    )
    coordinates_df = samples.sparkSession.createDataFrame(coordinates)
    return matrix.persons.join(coordinates_df, "place").drop("place")


def compute_top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top `k` eigenpairs of a positive semi-definite matrix using only `matmul`.

    Each iteration expands the search subspace by a block of residuals. Blocks are as large as
    memory allows, to reduce passes over the genotypes. Each eigenvector's sign is chosen so that
    its largest-magnitude element is positive.
    """
    max_block_size = _MAX_BASIS_VALUES // (size * _MAX_BASIS_BLOCKS)
    block_size = max(k, min(_SEARCH_BLOCK_SIZE * k, max_block_size))
    basis = np.zeros((size, 0))
    products = np.zeros((size, 0))
    residuals = np.random.default_rng(0).standard_normal((size, block_size))
    while True:
        new_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, matmul(new_block)])
        eigvals, rotation = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1]
        rotation = rotation[:, ::-1][:, : _MAX_BASIS_BLOCKS * block_size]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigvals[:block_size]
        )
        tolerances = _RESIDUAL_TOLERANCE * np.maximum(eigvals[:k], 1e-5 * eigvals[0])
        residual_norms = np.linalg.norm(residuals[:, :k], axis=0)
        if basis.shape[1] == size or (residual_norms <= tolerances).all():
            eigvecs = basis[:, :k]
            max_entries = np.take_along_axis(
                eigvecs, np.abs(eigvecs).argmax(axis=0)[None], axis=0
            )
            return eigvals[:k], eigvecs * np.sign(max_entries)


def adjust_for_ancestry(scores: DataFrame, components: DataFrame) -> DataFrame:
    """Add `adjusted_score`, the standardized residual from regressing scores on the components.

    Each list is fitted separately and must score all persons. The components are then orthonormal
    with mean 0, so the least-squares fit is a sum of projections.
    """
    scores = checkpoint(scores.select(*SCORE_KEY, "score_sum"))
    means = scores.groupBy("list_name").agg(avg("score_sum").alias("mean"))
    with_means = scores.join(means, "list_name")
    centered = col("score_sum") - col("mean")
    with_pcs = with_means.join(
        components.where(col("eigenvalue") > MIN_SCORE_STDDEV), list(PERSON)
    )
    slopes = with_pcs.groupBy("list_name", "component").agg(
        F.sum(centered * col("coordinate")).alias("slope")
    )
    fitted_values = (
        components.join(slopes, "component")
        .groupBy(*PERSON, "list_name")
        .agg(F.sum(col("slope") * col("coordinate")).alias("trend"))
    )
    with_fitted = with_means.join(fitted_values, [*PERSON, "list_name"], "left")
    residuals = checkpoint(
        with_fitted.withColumn("residual", centered - zeroifnull("trend"))
    )
    stddevs = residuals.groupBy("list_name").agg(
        stddev_samp("residual").alias("spread")
    )
    adjusted = when(col("spread") >= MIN_SCORE_STDDEV, col("residual") / col("spread"))
    return residuals.join(stddevs, "list_name").select(
        *scores.columns, adjusted.alias("adjusted_score")
    )


class CohortModel(NamedTuple):
    """Naive Bayes model parameters: `alt_freq` per cohort and variant, `n_persons` per cohort."""

    frequencies: DataFrame
    cohorts: DataFrame


def fit_cohort_model(
    genotypes: DataFrame,
    samples: DataFrame,
    training_set: DataFrame,
    pseudocount: float = 20,
) -> CohortModel:
    """Estimate allele frequencies from `training_set` for the variants present in all cohorts.

    Each cohort's counts are smoothed with `pseudocount` alleles at the pooled frequency, which
    prevents overfitting on small cohorts.
    """
    training_set = training_set.select(*PERSON, lit(True).alias("trains"))
    allele_counts = with_group_counts(
        with_calls(get_shared_variants(genotypes, samples), genotypes),
        samples.join(training_set, list(PERSON), "left"),
        training=col("trains"),
    )
    alt_count = col("training_alt")
    n_alleles = 2 * col("training_called")
    window = Window.partitionBy(*VARIANT)
    pooled_freq = (F.sum(alt_count).over(window) + 0.5) / (
        F.sum(n_alleles).over(window) + 1
    )
    alt_freq = (alt_count + pseudocount * pooled_freq) / (n_alleles + pseudocount)
    return CohortModel(
        allele_counts.select("cohort", *VARIANT, alt_freq.alias("alt_freq")),
        training_set.groupBy("cohort").agg(count("*").alias("n_persons")),
    )


def predict_cohorts(
    genotypes: DataFrame, samples: DataFrame, model: CohortModel
) -> DataFrame:
    """Return each person's `predicted_cohort`, with its posterior probability as `confidence`.

    A cohort's log-likelihood is computed as an ordinary score, using that cohort's log allele
    frequencies as weights. Missing calls are skipped rather than imputed.
    """
    log_frequencies = {
        "alt_allele": log("alt_freq"),
        "ref_allele": log1p(-col("alt_freq")),
    }
    allele_weights = [
        struct(col(allele).alias("effect_allele"), beta.alias("beta"))
        for allele, beta in log_frequencies.items()
    ]
    weights = model.frequencies.where(col("ref_allele") != col("alt_allele")).select(
        canonical_id().alias("variant_id"),
        col("cohort").alias("label"),
        inline(array(allele_weights)),
    )
    canonical_rows = filter_passing_autosomes(genotypes).withColumn(
        "variant_id", canonical_id()
    )
    likelihoods = weighted_sums(
        with_terms(canonical_rows, weights, ["label"]), samples, ["label"]
    )

    persons = distinct_persons(samples)
    candidates = cross_join_cohorts(persons, model.cohorts, name="label").join(
        model.cohorts.withColumnRenamed("cohort", "label"), "label"
    )
    log_posterior = zeroifnull("observed_sum") + log("n_persons")
    gap_to_max = (
        F.max(log_posterior).over(Window.partitionBy(*persons.columns)) - log_posterior
    )
    return (
        candidates.join(likelihoods, [*persons.columns, "label"], "left")
        .withColumn("deficit", gap_to_max)
        .groupBy(*persons.columns)
        .agg(
            F.min(struct(F.round("deficit", 6), "label"))["label"].alias(
                "predicted_cohort"
            ),
            (1 / F.sum(exp(-col("deficit")))).alias("confidence"),
        )
    )


def _standardize_calls(calls: np.ndarray) -> np.ndarray:
    is_called = calls != MISSING
    mean = row_means(calls, is_called)
    return (calls - mean) * is_called / np.sqrt(mean * (1 - mean / 2))
