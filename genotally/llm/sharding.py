"""Partition a corpus into byte-balanced shards by histogram sort, using only built-in functions.

Each pass refines the splitters using exact byte counts below candidate keys; only these counts are
shuffled (Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993). The documents
are then shuffled once. Shards are subpartitioned the same way, so a shard can span multiple tasks.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from genotally.errors import InputError
from genotally.llm.columns import unique_column_name
from genotally.llm.workspace import Workspace

MAX_PARTS = 2**16
"""Caps the splitters sent to tasks and, together with the probes per pass, the rows collected."""

_TEXT_BITS, _ID_BITS = 40, 22
_PROBES_PER_PASS = 2**15
_MIN_PROBE_BITS = 3
_PART_TOLERANCE = 0.25


class _Probe(NamedTuple):
    """A candidate splitter, with the exact byte and row counts of all smaller keys."""

    key: int
    size: int
    rows: int


class _SplitTarget(NamedTuple):
    """The target cumulative byte count for a splitter, and the allowed deviation."""

    size: Fraction
    slack: float


def document_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 length of `text` plus one separator byte."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    part_bytes: int = 2**27,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into shards, adding `shard` and a contiguous, zero-based `slot` within it.

    Documents are ordered by a hash of `text`, then of `doc_id`. A shard's byte size deviates from
    the mean by at most `tolerance` times the mean or the largest document size, whichever is
    greater. Identical texts share a shard unless that bound requires splitting them.

    A null text counts as one byte, and a null ID is treated like any other ID. Rows with the same
    text and ID act as one large document: they share a shard and get consecutive slots. Small
    inputs may leave some shards empty, and empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_PARTS:
        raise InputError(f"The number of shards must lie between 1 and {MAX_PARTS}")
    spark = documents.sparkSession
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 64 - _TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    sort_key = shiftleft(text_hash, _ID_BITS) + id_hash
    with Workspace(spark) as workspace:
        doc_sizes = workspace.store(
            documents.select(sort_key.alias("key"), document_bytes().alias("size"))
        )
        stats = doc_sizes.agg(F.sum("size"), count("*"), F.max("size")).first()
        total_bytes, n_rows, max_doc_bytes = (value or 0 for value in stats)
        n_tasks = max(
            total_bytes / part_bytes,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        parts_per_shard = min(math.ceil(n_tasks / n_shards), MAX_PARTS // n_shards)
        n_parts = n_shards * parts_per_shard
        shard_slack = max(tolerance * total_bytes / n_shards, max_doc_bytes) / 2
        part_slack = max(_PART_TOLERANCE * total_bytes / n_parts, max_doc_bytes) / 2
        targets = [
            _SplitTarget(
                Fraction(total_bytes * i, n_parts),
                part_slack if i % parts_per_shard else shard_slack,
            )
            for i in range(n_parts)
        ]
        splitters = _find_splitters(
            doc_sizes,
            targets,
            _Probe(2 ** (_TEXT_BITS + _ID_BITS), total_bytes, n_rows),
        )
    return _repartition_by_range(
        documents, sort_key, sorted(splitters), sorted(splitters[::parts_per_shard])
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with consecutive slots per file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    doc_sizes: DataFrame, targets: Sequence[_SplitTarget], upper_bound: _Probe
) -> list[_Probe]:
    """Find a splitter near each target by repeatedly subdividing key ranges with unmet targets."""
    brackets = dict.fromkeys(targets, (_Probe(0, 0, 0), upper_bound))

    def get_nearest_probe(target: _SplitTarget) -> _Probe:
        return min(brackets[target], key=lambda probe: abs(probe.size - target.size))

    range_bits = _TEXT_BITS + _ID_BITS
    while range_bits and (
        unmet_targets := [
            t for t in brackets if abs(get_nearest_probe(t).size - t.size) > t.slack
        ]
    ):
        range_starts = {brackets[target][0] for target in unmet_targets}
        probe_bits = max(
            _MIN_PROBE_BITS, int(math.log2(_PROBES_PER_PASS / len(range_starts)))
        )
        # Try all boundaries between distinct texts before splitting duplicates of the same text.
        bucket_bits = max(
            range_bits - probe_bits, _ID_BITS if range_bits > _ID_BITS else 0
        )
        buckets = _compute_bucket_bounds(
            doc_sizes, range_starts, range_bits, bucket_bits
        )
        for target in unmet_targets:
            index = bisect_right(
                buckets, target.size, key=lambda bucket: bucket[0].size
            )
            brackets[target] = buckets[index - 1]
        range_bits = bucket_bits
    return [get_nearest_probe(target) for target in targets]


def _compute_bucket_bounds(
    doc_sizes: DataFrame, range_starts: set[_Probe], range_bits: int, bucket_bits: int
) -> list[tuple[_Probe, _Probe]]:
    """Return bounds of the non-empty `2**bucket_bits`-key buckets in each `2**range_bits` range."""
    running_totals = {start.key >> range_bits: start for start in range_starts}
    histogram = (
        doc_sizes.where(
            f"shiftright(key, {range_bits}) IN ({', '.join(map(str, running_totals))})"
        )
        .groupBy(shiftleft(shiftright("key", bucket_bits), bucket_bits))
        .agg(F.sum("size"), count("*"))
    )
    buckets = []
    for key, n_bytes, n_rows in sorted(histogram.collect()):
        low = running_totals[key >> range_bits]._replace(key=key)
        running_totals[key >> range_bits] = high = _Probe(
            key + 2**bucket_bits, low.size + n_bytes, low.rows + n_rows
        )
        buckets.append((low, high))
    return buckets


def _repartition_by_range(
    documents: DataFrame,
    sort_key: Column,
    part_starts: Sequence[_Probe],
    shard_starts: Sequence[_Probe],
) -> DataFrame:
    """Route each row to the last partition starting at or below its key; add `shard` and `slot`."""
    key_column = unique_column_name(documents, "key")
    part_column = unique_column_name(documents, "part")
    df = documents.withColumns({key_column: sort_key, part_column: lit(0)})
    part_id = col(part_column)
    start_keys = _array_literal([start.key for start in part_starts])
    for bit in reversed(range((len(part_starts) - 1).bit_length())):
        candidate_id = part_id + 2**bit
        should_advance = get(start_keys, candidate_id) <= col(key_column)
        df = df.withColumn(
            part_column, when(should_advance, candidate_id).otherwise(part_id)
        )
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in part_starts]
    slot_offsets = [
        start.rows - shard_starts[shard_id].rows
        for start, shard_id in zip(part_starts, shard_ids)
    ]
    row_index = (
        row_number().over(Window.partitionBy(part_id).orderBy(key_column, "doc_id")) - 1
    )
    assignments = {
        "shard": _array_literal(shard_ids)[part_id].cast("int"),
        "slot": _array_literal(slot_offsets)[part_id] + row_index,
    }
    return (
        df.repartitionById(len(part_starts), part_id)
        .withColumns(assignments)
        .drop(key_column, part_column)
    )


def _array_literal(values: list[int]) -> Column:
    """Build an array literal from one JSON string to avoid sending Spark each element in turn."""
    return from_json(lit(json.dumps(values)), "array<long>")
