"""Column sums of the genotype matrix: one value per person, aggregated over variants.

Exploding the calls would create one row per cell. Instead each task computes partial sums as
matrices, and Spark aggregates them by sample index. Only the per-shard totals are joined to the
persons.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode

from genotally.operators.cohorts import sample_list_keys, distinct_persons
from genotally.runtime.batches import iter_call_blocks
from genotally.runtime.cells import MISSING, Cells, call_matrix, flat_dosages
from genotally.runtime.scratch import checkpoint

_MAX_BUFFERED_VALUES = 2**24
_UNLISTED_SAMPLE_INDEX = -1

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class SumSpec:
    """Specification of a per-person aggregation.

    `measure` takes a block of rows that share a sample list. For each combination of the string
    `keys` it yields the key values and a matrix with one row per entry in `sums` and the same
    columns as `sample_values`. If the input rows have no calls, `fetch` loads them inside the task.
    """

    keys: Sequence[str]
    sums: Sequence[str]
    measure: Callable[[pa.RecordBatch], Iterable[tuple[tuple, np.ndarray]]]
    fetch: BatchTransform | None = None


def sample_values(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ALT counts (0 where missing) and a mask of the non-missing values.

    Dosages take precedence over calls. An all-missing column is prepended to represent persons
    absent from the sample list.
    """
    calls = np.pad(call_matrix(block["gt"]), [(0, 0), (1, 0)], constant_values=MISSING)
    is_observed = calls != MISSING
    values = calls * is_observed
    if "ds" in block.schema.names:
        row_mask = block["ds"].is_valid().to_numpy(zero_copy_only=False)
        dosages = flat_dosages(block["ds"]).values.reshape(
            row_mask.sum(), values.shape[1] - 1
        )
        has_dosage = ~np.isnan(dosages)
        values = values.astype(dosages.dtype)
        values[row_mask, 1:] = np.where(has_dosage, dosages, values[row_mask, 1:])
        is_observed[row_mask, 1:] |= has_dosage
    return values, is_observed


def sum_by_person(rows: DataFrame, samples: DataFrame, tally: SumSpec) -> DataFrame:
    """Return one row per person and key present in their cohort, with all sums as doubles."""
    shard = sample_list_keys(samples)
    persons = distinct_persons(samples)
    keys = [*shard, *tally.keys]
    fields = [f"{name} string" for name in keys] + [
        f"{name} array<double>" for name in tally.sums
    ]
    partial_sums = rows.mapInArrow(
        partial(_accumulate_sums, shard, tally), ", ".join(fields)
    )
    # Co-locate each shard's arrays before exploding, so most of the aggregation happens map-side.
    partial_sums = checkpoint(partial_sums.hint("rebalance", *keys))
    shard_totals = (
        partial_sums.select(
            *keys, posexplode(arrays_zip(*tally.sums)).alias("column", "own")
        )
        .groupBy(*keys, (col("column") + _UNLISTED_SAMPLE_INDEX).alias("sample_idx"))
        .agg(*(F.sum(col("own")[name]).alias(name) for name in tally.sums))
    )
    sample_indices = persons
    if "chrom" in shard:
        sample_indices = (
            persons.join(partial_sums.select(*shard).distinct(), "cohort")
            .join(samples, [*persons.columns, "chrom"], "left")
            .fillna(_UNLISTED_SAMPLE_INDEX, ["sample_idx"])
        )
    return (
        sample_indices.join(shard_totals, [*shard, "sample_idx"])
        .groupBy(*persons.columns, *tally.keys)
        .agg(*(F.sum(name).alias(name) for name in tally.sums))
    )


def _accumulate_sums(
    shard: Sequence[str], tally: SumSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [*shard, *tally.keys, *tally.sums]
    sums: dict[tuple, np.ndarray] = {}
    n_buffered = 0
    for shard_key, block in iter_call_blocks(
        tally.fetch(batches) if tally.fetch else batches, shard
    ):
        for key, block_sums in tally.measure(block):
            if shard_key + key not in sums:
                sums[shard_key + key] = np.zeros(block_sums.shape)
                n_buffered += block_sums.size
            sums[shard_key + key] += block_sums
            if n_buffered > _MAX_BUFFERED_VALUES:
                yield _sums_to_batch(sums, column_names)
                sums, n_buffered = {}, 0
    if sums:
        yield _sums_to_batch(sums, column_names)


def _sums_to_batch(
    sums: dict[tuple, np.ndarray], column_names: list[str]
) -> pa.RecordBatch:
    columns = [
        *(pa.array(values, pa.string()) for values in zip(*sums)),
        *(Cells.of(vectors).as_lists() for vectors in zip(*sums.values())),
    ]
    return pa.record_batch(columns, column_names)
