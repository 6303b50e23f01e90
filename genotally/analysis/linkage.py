"""Linkage disequilibrium (LD): the correlation between the calls of nearby variants."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from genotally.analysis.graphs import connected_components, find_greedily_covered_nodes
from genotally.functions.calls import n_calls
from genotally.functions.text import is_finite
from genotally.operators.matching import first_record_per_variant
from genotally.operators.records import RECORD_SITE, with_calls
from genotally.runtime.batches import BLOCK_CELLS, keyed_batch
from genotally.runtime.cells import MISSING, call_matrix
from genotally.runtime.scratch import checkpoint
from genotally.schemas import RECORD, SHARD

WINDOW_BASES = 10_000
MIN_R_SQUARED = 0.5

_WINDOWS_PER_BIN = 8
_ROWS_PER_TILE = 512


@dataclass(frozen=True)
class RowComparator:
    """A pairwise row comparison and the names of its output columns.

    `measure` takes two call matrices. It returns a boolean mask of the row pairs to keep, and a
    matrix of values for each entry in `names`.
    """

    names: Sequence[str]
    measure: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, list[np.ndarray]]]


def compare_nearby(
    records: DataFrame,
    genotypes: DataFrame,
    window: int,
    comparator: RowComparator,
    rows_per_tile: int = _ROWS_PER_TILE,
) -> DataFrame:
    """Compare pairs of `records` in the same shard that are at most `window` bases apart.

    Returns the pairs the comparator keeps, as `record_a` < `record_b`, with `distance` and the
    comparator's values. Records are compared as matrices within position bins, each of which also
    includes an overlap from the start of the next bin. Dense bins are split into tiles, and each
    tile pair is processed independently.
    """
    bin_width = max(1, window * _WINDOWS_PER_BIN)
    primary_bin, overlap_bin = (
        pos - pmod(pos, bin_width) for pos in (col("pos"), col("pos") - window)
    )
    binned = records.select(
        *RECORD_SITE,
        explode(array_distinct(array(primary_bin, overlap_bin))).alias("bin"),
    )
    binned = binned.join(binned.groupBy(*SHARD, "bin").count(), [*SHARD, "bin"])

    tile_rows = least(ceil(BLOCK_CELLS / (n_calls(genotypes) + 1)), lit(rows_per_tile))
    n_tiles = ceil(col("count") / tile_rows)
    tiled = with_calls(binned, genotypes).select(
        *RECORD_SITE,
        "bin",
        "gt",
        (col("bin") == primary_bin).alias("at_home"),
        pmod(xxhash64("record_id"), n_tiles).alias("tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("partner"),
    )
    tile_pair = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, window, comparator)

    return (
        tiled.withColumns(tile_pair)
        .groupBy(*SHARD, "bin", *tile_pair)
        .applyInArrow(
            compare_tile_pair,
            "cohort string, chrom string, record_a long, record_b long, distance long"
            + "".join(f", {name} double" for name in comparator.names),
        )
    )


def find_linked_pairs(
    records: DataFrame,
    genotypes: DataFrame,
    window: int = WINDOW_BASES,
    min_r_squared: float = MIN_R_SQUARED,
    rows_per_tile: int = _ROWS_PER_TILE,
) -> DataFrame:
    """Return nearby pairs of `records` whose `r_squared` is at least `min_r_squared`.

    `r_squared` is computed over the `n_compared` samples called in both records. Tasks prefilter
    with a floating-point tolerance; the threshold is then applied in exact decimal arithmetic.
    """

    def prefilter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        moments = _compute_scaled_moments(left, right)
        _, covariance, variance_a, variance_b = moments
        is_candidate = covariance**2 >= (min_r_squared - 1e-9) * variance_a * variance_b
        return is_candidate & (variance_a > 0) & (variance_b > 0), moments

    moment_cols = ["n_compared", "covariance", "variance_a", "variance_b"]
    covariance, variance_a, variance_b = (
        col(name).cast("decimal(15,0)") for name in moment_cols[1:]
    )
    threshold = lit(min_r_squared).cast("decimal(6,5)")
    r_squared = col("covariance") ** 2 / (col("variance_a") * col("variance_b"))
    return (
        compare_nearby(
            records,
            genotypes,
            window,
            RowComparator(moment_cols, prefilter_pairs),
            rows_per_tile,
        )
        .where(covariance * covariance >= threshold * variance_a * variance_b)
        .withColumns(
            {"n_compared": col("n_compared").cast("long"), "r_squared": r_squared}
        )
        .select("record_a", "record_b", *SHARD, "distance", "n_compared", "r_squared")
    )


def find_ld_blocks(
    genotypes: DataFrame,
    weights: DataFrame,
    window: int = WINDOW_BASES,
    min_r_squared: float = MIN_R_SQUARED,
) -> DataFrame:
    """Group each cohort's listed variants into LD blocks, the connected components of linked pairs.

    `block_id` is the block's lowest `record_id`. Each row includes the block's size and position
    range.
    """
    records = checkpoint(
        first_record_per_variant(genotypes, weights).select(*RECORD_SITE)
    )
    pairs = find_linked_pairs(records, genotypes, window, min_r_squared)
    edges = checkpoint(
        pairs.select("cohort", "record_a", "record_b").toDF("cohort", "a", "b")
    )
    components = connected_components(edges).toDF(*RECORD, "root")
    members = records.join(components, list(RECORD), "left").withColumn(
        "block_id", coalesce("root", "record_id")
    )
    blocks = members.groupBy("cohort", "block_id").agg(
        count("*").alias("block_size"),
        F.min("pos").alias("start_pos"),
        F.max("pos").alias("end_pos"),
    )
    return members.join(blocks, ["cohort", "block_id"]).select(
        "record_id", *SHARD, "block_id", "block_size", "start_pos", "end_pos"
    )


def clump(
    genotypes: DataFrame,
    weights: DataFrame,
    window: int = WINDOW_BASES,
    min_r_squared: float = MIN_R_SQUARED,
) -> DataFrame:
    """Clump weights that have a `p_value` into independent signals in each cohort.

    Records are processed greedily by ascending p-value. A record not yet in a clump becomes an
    index variant (`is_index`), and unassigned records in LD with it join its clump.
    `index_record_id` identifies each record's index variant.
    """
    p_values = (
        weights.where(is_finite("p_value")).groupBy("variant_id").agg(F.min("p_value"))
    )
    p_values = p_values.toDF("variant_id", "p_value")
    records = checkpoint(
        first_record_per_variant(genotypes, p_values)
        .join(p_values, "variant_id")
        .select(*RECORD_SITE, "variant_id", "p_value")
    )
    endpoints = records.select(*RECORD, struct("p_value", "record_id", "pos"))
    src = least("end_a", "end_b")
    dst = greatest("end_a", "end_b")
    edges = checkpoint(
        find_linked_pairs(records, genotypes, window, min_r_squared)
        .join(endpoints.toDF("cohort", "record_a", "end_a"), ["cohort", "record_a"])
        .join(endpoints.toDF("cohort", "record_b", "end_b"), ["cohort", "record_b"])
        .select(
            "cohort",
            src["record_id"].alias("earlier"),
            src.alias("earlier_turn"),
            dst["record_id"].alias("node"),
            dst.alias("turn"),
            struct("chrom", dst["pos"].alias("pos"), dst.alias("turn")).alias("place"),
        )
    )
    non_index_nodes = find_greedily_covered_nodes(edges.drop("earlier_turn")).toDF(
        "cohort", "earlier"
    )
    assignments = (
        edges.join(non_index_nodes, ["cohort", "earlier"], "left_anti")
        .groupBy("cohort", col("node").alias("record_id"))
        .agg(min_by("earlier", "earlier_turn").alias("claimant"))
    )
    return records.join(assignments, list(RECORD), "left").select(
        "record_id",
        "cohort",
        "variant_id",
        "p_value",
        coalesce("claimant", "record_id").alias("index_record_id"),
        col("claimant").isNull().alias("is_index"),
    )


def _compare_tiles(tiles: pa.Table, window: int, comparator: RowComparator) -> pa.Table:
    record_id, pos, in_primary_bin, tile, low, high = (
        tiles[name].to_numpy()
        for name in ("record_id", "pos", "at_home", "tile", "low", "high")
    )
    calls = call_matrix(tiles["gt"])
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    mask, values = comparator.measure(calls[left], calls[right])
    mask &= np.abs(pos[left, None] - pos[right]) <= window
    mask &= in_primary_bin[left, None] | in_primary_bin[right]
    i, j = np.nonzero(np.triu(mask, 1) if low[0] == high[0] else mask)
    pairs = keyed_batch(
        {key: tiles[key][0].as_py() for key in SHARD},
        record_a=np.minimum(record_id[left[i]], record_id[right[j]]),
        record_b=np.maximum(record_id[left[i]], record_id[right[j]]),
        distance=np.abs(pos[left[i]] - pos[right[j]]),
        **{name: matrix[i, j] for name, matrix in zip(comparator.names, values)},
    )
    return pa.Table.from_batches([pairs])


def _compute_scaled_moments(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return each row pair's shared call count n, and its covariance and variances times n**2."""
    called_a, called_b = (
        (calls != MISSING).astype(np.float64) for calls in (left, right)
    )
    a, b = left * called_a, right * called_b
    n = called_a @ called_b.T
    sum_a = a @ called_b.T
    sum_b = called_a @ b.T
    return [
        n,
        n * (a @ b.T) - sum_a * sum_b,
        n * (a**2 @ called_b.T) - sum_a**2,
        n * (called_a @ b.T**2) - sum_b**2,
    ]
