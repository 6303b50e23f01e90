"""Jointly re-estimate a study's effects so that variants in LD do not double-count a signal.

This implements the summary-statistics lasso of Mak et al. (2017), whose solution is the maximum a
posteriori estimate under a Laplace prior. Given the study's effects b per standard deviation of the
calls, each cohort's joint effects u minimize

    u'((1 - s) R + s I) u / 2  -  b'u  +  penalty * sum(|u|).

R is the cohort's correlation matrix, tapered linearly to 0 at the edge of the window. Unlike a hard
cut-off, tapering keeps R positive semi-definite, so the solution is unique.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from genotally.analysis.linkage import WINDOW_BASES, RowComparator, compare_nearby
from genotally.errors import InputError
from genotally.functions.calls import with_call_counts
from genotally.operators.matching import used_weights
from genotally.operators.ordering import (
    first_row_per_group,
    running_sum,
    with_running_aggregates,
)
from genotally.operators.records import RECORD_SITE, with_calls
from genotally.runtime.batches import keyed_batch
from genotally.runtime.cells import centered_calls
from genotally.runtime.scratch import checkpoint, scratch_table
from genotally.schemas import RECORD, SHARD

_TOLERANCE = 1e-7
_LD_ENTRIES_PER_BLOCK = 2**20


def shrink_effects(
    genotypes: DataFrame,
    weights: DataFrame,
    penalty: float = 0.01,
    ridge: float = 0.5,
    window: int = WINDOW_BASES,
    links_per_block: int = _LD_ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return the joint `beta` and original `study_beta` per cohort for each variant in one list.

    Each variant takes its effect from its first used weight line. `ridge` is s in the module's
    objective. Effects eliminated by the L1 penalty, and those of variants with zero variance in the
    cohort, are exactly 0.
    """
    if not (0 < ridge <= 1 and penalty >= 0):
        raise InputError(
            "ridge must be above 0 and at most 1, and penalty must not be negative"
        )
    variants = _standardize_effects(genotypes, weights)
    ld_matrix = _build_ld_matrix(variants, genotypes, window, strength=1 - ridge)
    effects = _solve_blockwise(variants, ld_matrix, penalty, links_per_block)
    beta = zeroifnull(try_divide(nullifzero("effect"), "scale"))
    return variants.join(effects, list(RECORD)).select(
        "cohort",
        "line_id",
        "variant_id",
        "effect_allele",
        "study_beta",
        beta.alias("beta"),
    )


def _standardize_effects(genotypes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the used variants with the `scale` converting a beta to a standardized ALT effect."""
    weight_cols = [
        "line_id",
        "variant_id",
        "effect_allele",
        "status",
        col("beta").alias("study_beta"),
    ]
    first_lines = first_row_per_group(
        used_weights(weights, genotypes), RECORD, ["line_id"]
    )
    variants = first_lines.select(*RECORD_SITE, *weight_cols)
    n = col("n_called")
    alt_count = col("alt_count")
    sum_squares = col("n_het") + 4 * col("n_hom_alt")
    stddev = zeroifnull(try_divide(sqrt(n * sum_squares - alt_count * alt_count), n))
    scale = when(col("status") == "alt", stddev).otherwise(-stddev)
    call_counts = with_call_counts(with_calls(variants, genotypes))
    return checkpoint(call_counts.select(*variants.columns, scale.alias("scale")))


def _build_ld_matrix(
    variants: DataFrame, genotypes: DataFrame, window: int, strength: float
) -> DataFrame:
    """Build the sparse LD matrix as `(cohort, record_id, neighbour, link)`, diagonal included."""
    taper = 1 - col("distance") / (window + 1)
    pairs = compare_nearby(
        variants, genotypes, window, RowComparator(["r"], _compute_correlations)
    )
    symmetric_pairs = array(
        *(
            struct(col(src).alias("record_id"), col(dst).alias("neighbour"))
            for src, dst in (("record_a", "record_b"), ("record_b", "record_a"))
        )
    )
    entries = pairs.select(
        "cohort", inline(symmetric_pairs), (strength * taper * col("r")).alias("link")
    )
    return checkpoint(entries.union(variants.select(*RECORD, "record_id", lit(1.0))))


def _solve_blockwise(
    variants: DataFrame, ld_matrix: DataFrame, penalty: float, links_per_block: int
) -> DataFrame:
    """Solve blocks of neighbouring variants in parallel, iterating until convergence.

    Each block holds the other blocks' effects fixed at their previous values. Alternate iterations
    shift the boundaries by half a block, so no linked pair is always split across blocks.
    """
    degrees = variants.join(ld_matrix.groupBy(*RECORD).count(), list(RECORD))
    state = with_running_aggregates(
        degrees, SHARD, ["pos", "record_id"], place=running_sum("count")
    ).select(
        *RECORD,
        "chrom",
        "place",
        (col("study_beta") * col("scale")).alias("target"),
        lit(0.0).alias("effect"),
    )

    def solve_block(block: pa.Table) -> pa.Table:
        return _solve_block(block, penalty)

    block_offset = 0
    while True:
        neighbours = state.select(*RECORD, "effect").toDF(
            "cohort", "neighbour", "neighbour_effect"
        )
        state = scratch_table(
            ld_matrix.join(neighbours, ["cohort", "neighbour"])
            .join(state, list(RECORD))
            .withColumn("block", floor((col("place") + block_offset) / links_per_block))
            .groupBy(*SHARD, "block")
            .applyInArrow(
                solve_block,
                "cohort string, chrom string, record_id long, place long, target double, "
                "effect double, unsettled double",
            )
        )
        if state.where(col("unsettled") > _TOLERANCE).isEmpty():
            return state.select(*RECORD, "effect")
        block_offset = links_per_block // 2 - block_offset


def _solve_block(block: pa.Table, penalty: float) -> pa.Table:
    """Minimize the objective over one block by proximal gradient descent (soft thresholding).

    A damping term penalizes each variant's change from its previous effect, weighted by its total
    absolute LD with other blocks. This ensures that simultaneous block updates decrease the global
    objective, so the iterations converge.
    """
    record_ids, first_idx, row_idx = np.unique(
        block["record_id"].to_numpy(), return_index=True, return_inverse=True
    )
    cumulative_entries, target, prev_effect = (
        block[name].to_numpy()[first_idx] for name in ("place", "target", "effect")
    )
    neighbour = block["neighbour"].to_numpy()
    ld = block["link"].to_numpy()
    in_block = np.isin(neighbour, record_ids)
    col_idx = np.searchsorted(record_ids, neighbour) * in_block

    damping = np.bincount(row_idx, np.abs(ld) * ~in_block)
    cross_block_term = np.bincount(
        row_idx, ld * ~in_block * block["neighbour_effect"].to_numpy()
    )
    linear_term = target + damping * prev_effect - cross_block_term
    in_block_ld = ld * in_block
    curvature = np.bincount(row_idx, np.abs(ld))
    effect, max_change = prev_effect, np.inf
    while max_change > _TOLERANCE / 10:
        neg_gradient = (
            linear_term
            - damping * effect
            - np.bincount(row_idx, in_block_ld * effect[col_idx])
        )
        unthresholded = curvature * effect + neg_gradient
        new_effect = (
            np.sign(unthresholded)
            * np.maximum(np.abs(unthresholded) - penalty, 0)
            / curvature
        )
        effect, max_change = new_effect, np.max(curvature * np.abs(new_effect - effect))

    result = keyed_batch(
        {key: block[key][0].as_py() for key in SHARD},
        record_id=record_ids,
        place=cumulative_entries,
        target=target,
        effect=effect,
        unsettled=damping * np.abs(effect - prev_effect),
    )
    return pa.Table.from_batches([result])


def _compute_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute correlations with missing calls mean-imputed, so the result forms a Gram matrix."""
    a, b = (centered_calls(calls) for calls in (left, right))
    norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    return norms > 0, [
        np.divide(a @ b.T, norms, out=np.zeros(norms.shape), where=norms > 0)
    ]
