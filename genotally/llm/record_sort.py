"""Distributed sample sort across blocks, with per-record results returned to the source block.

Records are the rows of a byte matrix. Each block deduplicates its records and flags those with
duplicates, so even the most frequent record is sent only once per block. Sampled splitters divide
the sort order into ranges of roughly equal size. Spark groups the records by range, sorts each
range in a single task, and regroups the results by block.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from genotally.llm.blocks import Block, map_blocks, read_blocks
from genotally.llm.workspace import Workspace
from genotally.runtime.cells import Cells, flat_bytes
from genotally.runtime.memory import releasing

REQUEST_SCHEMA = (
    "records binary, is_multiple binary, places binary, sample array<binary>"
)
"""Schema of the columns produced by `RecordSorter.request`."""

MAX_RANGES = 2**21
"""Caps the number of splitters collected and broadcast. Past this limit, ranges grow instead."""

_SAMPLES_PER_RANGE = 32
_RUNS_SCHEMA = (
    "range long, block long, first long, width long, records binary, is_multiple binary"
)

OrderFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""For each record in the second array, counts the smaller records in the first. Both arrays are
deduplicated and sorted bytewise."""


class SortedRange(NamedTuple):
    """The distinct `records` of one range, sorted bytewise.

    Per input record, `places` holds its index and `is_multiple` flags duplicates within its block.
    """

    number: int
    n_ranges: int
    records: np.ndarray
    places: np.ndarray
    is_multiple: np.ndarray
    order: OrderFunction

    @property
    def ranks(self) -> np.ndarray:
        """The zero-based rank of each distinct record within the range."""
        return self.order(self.records, self.records)


def to_byte_strings(records: np.ndarray) -> np.ndarray:
    """View each record as a fixed-width byte string for lexicographic comparison."""
    return np.ascontiguousarray(records).view(f"S{records.shape[1]}").ravel()


def byte_order(among: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Rank `records` against `among` in lexicographic byte order. Implements `OrderFunction`."""
    if among is records:
        return np.arange(len(records))
    return np.searchsorted(to_byte_strings(among), to_byte_strings(records))


@dataclass(frozen=True)
class RecordSorter:
    """Distributed sorter in which each task holds about `range_records` records at a time."""

    range_records: int

    def request(self, records: np.ndarray) -> Block:
        """Build the sort request for a block. `records` must not be empty."""
        distinct, inverse_indices = _deduplicate_records(records)
        step = max(1, self.range_records // _SAMPLES_PER_RANGE)
        sample = distinct[zlib.crc32(distinct) % step :: step]
        return {
            "records": distinct,
            "is_multiple": np.bincount(inverse_indices) > 1,
            "places": inverse_indices,
            "sample": list(map(bytes, sample)),
        }

    def run(
        self,
        requests: DataFrame,
        process_range: Callable[[SortedRange], np.ndarray],
        workspace: Workspace,
        order_fn: OrderFunction = byte_order,
    ) -> DataFrame:
        """Run the sort and materialize the blocks with `answers` replacing the request columns.

        `answers` has one row of bytes per record, computed by `process_range` for each range.
        """
        requests = workspace.store(requests)
        splitters = _select_splitters(requests)
        broadcast_splitters = requests.sparkSession.sparkContext.broadcast(
            splitters.values
        )
        n_ranges = len(splitters.bounds)

        @releasing
        def partition_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partition_by_range(block, broadcast_splitters.value, order_fn)
                for block in read_blocks(batches)
            )

        def sort_range(runs: pa.Table) -> pa.Table:
            # Use a deterministic input order so that task retries produce the same results.
            runs = runs.sort_by([("block", "ascending"), ("first", "ascending")])
            range_id = runs["range"][0].as_py()
            width = runs["width"][0].as_py()
            data, bounds = flat_bytes(runs["records"], "uint8")
            records, inverse_indices = _deduplicate_records(data.reshape(-1, width))
            is_multiple = flat_bytes(runs["is_multiple"], "bool").values
            rows = process_range(
                SortedRange(
                    range_id, n_ranges, records, inverse_indices, is_multiple, order_fn
                )
            )
            results = Cells(rows.ravel(), bounds // width * rows.shape[1]).as_bytes()
            return runs.select(["block", "first"]).append_column("answers", results)

        sorted_runs = sort_array(collect_list(struct("first", "answers")))
        results_by_block = (
            requests.select("block", "records", "is_multiple")
            .mapInArrow(partition_blocks, _RUNS_SCHEMA)
            .groupBy("range")
            .applyInArrow(sort_range, "block long, first long, answers binary")
            .groupBy("block")
            .agg(sorted_runs["answers"].alias("answers"))
        )
        pending_blocks = requests.drop("records", "is_multiple", "sample")
        passthrough_columns = pending_blocks.drop("block", "places").columns

        def expand_results(block: Block) -> Block:
            results = np.frombuffer(b"".join(block["answers"]), np.uint8)
            inverse_indices = block["places"]
            rows = results.reshape(int(inverse_indices.max()) + 1, -1).take(
                inverse_indices, axis=0
            )
            return {name: block[name] for name in passthrough_columns} | {
                "answers": rows
            }

        schema = ", ".join(
            f"{name} binary" for name in [*passthrough_columns, "answers"]
        )
        output = workspace.store(
            map_blocks(
                pending_blocks.join(results_by_block, "block"), expand_results, schema
            )
        )
        workspace.release(requests)
        broadcast_splitters.destroy()
        return output


def _deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records sorted bytewise, and each input record's index into them."""
    sort_indices = np.argsort(to_byte_strings(records), kind="stable")
    records = records.take(sort_indices, axis=0)
    row_bytes = records.view(f"V{records.shape[1]}").ravel()
    is_first = np.concatenate([[True], row_bytes[1:] != row_bytes[:-1]])
    inverse_indices = np.empty(len(sort_indices), dtype=np.uint32)
    inverse_indices[sort_indices] = np.cumsum(is_first) - 1
    return records.compress(is_first, axis=0), inverse_indices


def _select_splitters(requests: DataFrame) -> Cells:
    sample = requests.select(explode("sample").alias("record"))
    step = max(_SAMPLES_PER_RANGE, math.ceil(sample.count() / (MAX_RANGES - 1)))
    # The lower 33 bits of the ID are the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    splitters = sample.orderBy("record").where(row_index % step == step - 1)
    return flat_bytes(splitters.toArrow()["record"].unique().sort(), "uint8")


def _partition_by_range(
    block: Block, splitters: np.ndarray, order_fn: OrderFunction
) -> pa.RecordBatch:
    """Split a block's records into contiguous runs that belong to the same range."""
    records = block["records"]
    n_records, width = records.shape
    range_ids = order_fn(splitters.reshape(-1, width), records)
    run_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    bounds = np.append(run_starts, n_records)
    return pa.record_batch(
        {
            "range": range_ids[run_starts],
            "block": np.full(len(run_starts), block["block"]),
            "first": run_starts,
            "width": np.full(len(run_starts), width),
            "records": Cells(records.ravel(), bounds * width).as_bytes(),
            "is_multiple": Cells(block["is_multiple"], bounds).as_bytes(),
        }
    )
