"""Helpers for grouping a task's input Arrow batches and building its output batches."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genotally.runtime.cells import flat_calls

BLOCK_CELLS = 2**22
"""Number of calls that a task converts to floating point at a time."""

_SLICE_BYTES = 2**18

Group = tuple[tuple, pa.RecordBatch]


def split_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[Group]:
    """Yield the key values and batch slice for each run of equal keys. Keys must be non-null."""
    if batch.num_rows == 0:
        return
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    starts = [0, *(np.flatnonzero(key_changed) + 1)]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
            start, end - start
        )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition sorted by `keys`, without materializing a whole group."""
    slices = (
        keyed_slice for batch in batches for keyed_slice in split_by_key(batch, keys)
    )
    for key, group in itertools.groupby(slices, key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def factorize_keys(keys: pa.RecordBatch) -> tuple[list[tuple], np.ndarray]:
    """Return the distinct tuples of a few non-null key columns and each row's group index."""
    codes = np.zeros(keys.num_rows, dtype=np.int64)
    for column in keys.columns:
        encoded = column.dictionary_encode()
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, first_indices, group_ids = np.unique(
        codes, return_index=True, return_inverse=True
    )
    return [
        tuple(key.values()) for key in keys.take(first_indices).to_pylist()
    ], group_ids


def iter_call_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_cells: int = BLOCK_CELLS
) -> Iterator[Group]:
    """Group genotype rows by key into blocks of at most `max_cells` calls (at least one row).

    The keys must determine the sample list, so that all rows in a block have the same length.
    """
    for batch in batches:
        for key, group in split_by_key(_cluster_by_keys(batch, keys), keys):
            rows_per_block = max(
                1, max_cells // max(1, len(flat_calls(group["gt"][:1]).values))
            )
            for start in range(0, group.num_rows, rows_per_block):
                yield key, group.slice(start, rows_per_block)


def iter_slices(column: pa.Array) -> Iterator[pa.Array]:
    """Yield small slices, for operations that need much more memory than their input."""
    slice_size = max(1, len(column) * _SLICE_BYTES // max(1, column.nbytes))
    return (
        column[start : start + slice_size]
        for start in range(0, len(column), slice_size)
    )


def keyed_batch(
    key: Mapping[str, str | int], **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with one constant column per entry of `key`, followed by `columns`."""
    n_rows = len(next(iter(columns.values())))
    key_columns = {name: pa.repeat(value, n_rows) for name, value in key.items()}
    return pa.record_batch(key_columns | columns)


def _cluster_by_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Make rows with equal keys contiguous. Batches that are already clustered are not copied."""
    distinct_keys, group_ids = factorize_keys(batch.select(keys))
    if np.count_nonzero(np.diff(group_ids)) < len(distinct_keys):
        return batch
    return batch.take(np.argsort(group_ids, kind="stable"))
