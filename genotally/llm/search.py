"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile:
one task multiplies the two matrices and selects each query's top k without a full sort. Partial
results are merged by tree reduction, so no step holds more than `fan_in` lists per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
)

from genotally.errors import InputError
from genotally.llm.workspace import store

_MAX_SCORE = 2**63 - 1
_EXCLUDED_SCORE = -(2**63)
_MAX_EXACT_DOUBLE_INT = 2**53
_SCORES_PER_BATCH = 2**21
# `cost` is the negated score, so an ascending sort puts hits in rank order.
_TOP_K_SCHEMA = (
    "query_id long, branch int, hits array<struct<cost: long, vec_id: long>>"
)


def quantize(embedding: Column | str, scale: float) -> Column:
    """Return `floor(scale * x)` per component, or null if any component is null or non-finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    tile_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ranks start at
    1, with ties broken by ascending ID. `skip_own` excludes candidates with the query's own ID.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. Duplicate candidates are ranked separately, duplicate
    queries are deduplicated, and distinct queries with the same ID share one result list. If either
    input is empty, the result is empty.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise InputError("k and tile_rows must be at least 1, and fan_in at least 2")
    queries, n_blocks = _assign_balanced_groups(
        _filter_valid_vectors(queries).distinct(), "block", tile_rows
    )
    candidates, n_shards = _assign_balanced_groups(
        _filter_valid_vectors(candidates), "shard", tile_rows
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own)

    blocks = queries.withColumn("shard", _explode_range(n_shards)).groupBy(
        "block", "shard"
    )
    shards = candidates.withColumn("block", _explode_range(n_blocks)).groupBy(
        "block", "shard"
    )
    hit_lists = blocks.cogroup(shards).applyInArrow(search, _TOP_K_SCHEMA)
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    parent_branch = floor(col("branch") / fan_in).alias("branch")
    max_branch = max(1, n_shards - 1)
    while max_branch:
        hit_lists = hit_lists.groupBy("query_id", parent_branch).agg(top_hits)
        max_branch = max_branch // fan_in
    return hit_lists.select(
        "query_id", posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-col("hit.cost")).alias("score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _assign_balanced_groups(
    df: DataFrame, group_column: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Distribute rows evenly across groups regardless of content; also return the group count."""
    rows_with_id = store(df.withColumn("number", monotonically_increasing_id()))
    n_groups = max(1, math.ceil(rows_with_id.count() / tile_rows))
    group_id = pmod(F.hash("number"), lit(n_groups))
    return (
        rows_with_id.select("vec_id", "vector", group_id.alias(group_column)),
        n_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_tile(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    block = block if shard.num_rows else block[:0]
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(candidate_ids)))
    hit_batches = [np.empty((3, 0), dtype=np.int64)]
    for start in range(0, len(query_ids), batch_size):
        products = queries[start : start + batch_size] @ candidates.T
        scores = products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        if skip_own:
            scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
                _EXCLUDED_SCORE
            )
        rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores != _EXCLUDED_SCORE))
        hit_batches.append(
            np.stack([rows + start, -scores[rows, columns], candidate_ids[columns]])
        )
    rows, costs, hit_ids = np.hstack(hit_batches)
    bounds = np.searchsorted(rows, np.arange(len(query_ids) + 1)).astype(np.int32)
    hits = pa.StructArray.from_arrays([costs, hit_ids], ["cost", "vec_id"])
    hit_lists = pa.ListArray.from_arrays(bounds, hits)
    return pa.table(
        {"query_id": query_ids, "branch": block["shard"], "hits": hit_lists}
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to float64 for speed if all sums stay exact, else to arbitrary-precision integers."""
    n_dims = min(matrix.shape[1] for matrix in matrices)
    max_abs_values = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    ]
    dtype = (
        np.float64
        if n_dims * math.prod(max_abs_values) < _MAX_EXACT_DOUBLE_INT
        else object
    )
    return [matrix[:, :n_dims].astype(dtype) for matrix in matrices]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores per row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
