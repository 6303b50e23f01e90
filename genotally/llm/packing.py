"""Packing documents into training sequences with sum-of-squares bin packing.

A sequence's gap is its remaining capacity. Each piece is placed to minimize the sum, over all gap
sizes, of the squared number of open sequences with that gap (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006). This keeps gap sizes diverse, so later pieces tend to find an
exact fit. Gaps left at the end are wasted capacity, so the open sequences are then repacked.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from genotally.errors import InputError, raise_on_invalid_rows
from genotally.llm.columns import join_lookup, unique_column_name
from genotally.llm.tokenizing import Encoder
from genotally.llm.words import concat_ranges, split_text_batches
from genotally.llm.workspace import store
from genotally.operators.ordering import with_rank
from genotally.runtime.cells import Cells
from genotally.runtime.memory import releasing

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_NO_GAP_SENTINEL = 2**40


def tokenize_and_split(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). A null or empty text yields only `end_id`. Duplicate rows
    each produce their own pieces, a null `doc_id` is preserved, and other columns are ignored.
    """
    if capacity < 1:
        raise InputError("A sequence must hold at least one token")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    @releasing
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids, bounds = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            n_pieces = -(-np.diff(bounds) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_bounds = np.append(
                bounds[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_bounds),
                    "token_ids": Cells(ids, piece_bounds).as_bytes(),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_group_size: int = 2**16
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, placing pieces contiguously from 0.

    Pieces are distributed round-robin, longest first, into groups of at most `max_group_size`, so
    all groups have a similar length distribution. One task packs each group using only the lengths.
    Ties are broken by `doc_id` and `piece`, and duplicate rows are packed separately. Empty input
    gives empty output. A `length` that is null or outside 1 to `capacity` raises an error.
    """
    row_id_col = unique_column_name(pieces, "number")
    pieces = store(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    lengths = pieces.select(col(row_id_col).alias("key"), "doc_id", "piece", "length")
    invalid_rows = lengths.where(~zeroifnull("length").between(1, capacity)).drop("key")
    raise_on_invalid_rows(invalid_rows, f"Pieces must have 1 to {capacity} tokens")
    n_groups = max(1, math.ceil(lengths.count() / max_group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("turn")
        sequence, offset = _bin_pack(group["length"].to_numpy(), capacity)
        sequence_id = sequence * n_groups + group["group"].to_numpy()
        return pa.table(
            {"key": group["key"], "sequence_id": sequence_id, "offset": offset}
        )

    assignments = (
        with_rank(lengths, [], [-col("length"), "doc_id", "piece", "key"], "turn")
        .select("key", "length", "turn", ((col("turn") - 1) % n_groups).alias("group"))
        .groupBy("group")
        .applyInArrow(pack_group, "key long, sequence_id long, offset long")
    )
    return join_lookup(pieces, col(row_id_col), store(assignments)).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `token_ids`, `length`, and per-piece doc ids and offsets."""
    piece = struct("offset", "doc_id", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(piece)).alias("pieces")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _bin_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset, repacking open sequences while the total shrinks."""
    sequences, offsets = _run_packing_pass(lengths, capacity)
    while True:
        to_repack = np.flatnonzero(
            np.bincount(sequences, lengths)[sequences] < capacity
        )
        open_sequences = np.unique(sequences[to_repack])
        new_sequences, new_offsets = _run_packing_pass(lengths[to_repack], capacity)
        if new_sequences.max(initial=-1) + 1 >= len(open_sequences):
            return sequences, offsets
        sequences[to_repack], offsets[to_repack] = (
            open_sequences[new_sequences],
            new_offsets,
        )


def _run_packing_pass(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one sum-of-squares packing pass, breaking ties by tightest fit."""
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a sequence is removed from or added to each gap size. Full
    # and unopened sequences are excluded.
    remove_cost = np.full(capacity + 1, _NO_GAP_SENTINEL)
    add_cost = np.ones(capacity + 1, dtype=np.int64)
    remove_cost[capacity] = add_cost[0] = 0
    sequences, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    n_opened = 0
    for piece, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        sequence = n_opened if gap == capacity else sequences_by_gap[gap].pop()
        n_opened += gap == capacity
        sequences_by_gap[new_gap].append(sequence)
        sequences[piece], offsets[piece] = sequence, capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            n = len(sequences_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * n if n else _NO_GAP_SENTINEL
            ), 2 * n + 1
    return sequences, offsets
