"""The packed encoding of calls and dosages, and element-wise expressions over them.

When packed, `gt` is a string with one character per call (0, 1, 2 or `.`) and `ds` is binary, with
one little-endian 32-bit float per dosage. Spark processes arrays element by element but copies
packed values in bulk, so they are several times cheaper to store, read and send to a task. The
expressions here accept either form, and are vectorized over Arrow batches for the same reason.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import ArrayType

from genotally.runtime.cells import (
    MISSING,
    Cells,
    calls_as_text,
    flat_bytes,
    flat_calls,
    flat_dosages,
)

HARD_CALL_THRESHOLD = 0.1
"""Maximum distance between a dosage and the nearest integer for a hard call."""

CALLED_GENOTYPES = (0, 1, 2)


def pack_genotypes(genotypes: DataFrame) -> DataFrame:
    """Convert `gt` and `ds` to packed form, unless they are already packed."""
    packers = {"gt": (_pack_calls, "string"), "ds": (_pack_dosages, "binary")}
    return _convert_columns(genotypes, packers, from_arrays=True)


def unpack_genotypes(genotypes: DataFrame) -> DataFrame:
    """Convert `gt` and `ds` to arrays, unless they are already arrays."""
    unpackers = {
        "gt": (_unpack_calls, "array<tinyint>"),
        "ds": (_unpack_dosages, "array<float>"),
    }
    return _convert_columns(genotypes, unpackers, from_arrays=False)


def flip_genotypes_where(genotypes: DataFrame, condition: Column) -> DataFrame:
    """Return packed rows, replacing each call and dosage c with 2 - c where `condition` is true."""
    converters = {"gt": (_flip_calls, "string"), "ds": (_flip_dosages, "binary")}
    present_columns = [name for name in converters if name in genotypes.columns]
    return genotypes.withColumns(
        {
            name: arrow_udf(*converters[name])(name, condition)
            for name in present_columns
        }
    )


def hard_calls(
    ds: Column | str = "ds", threshold: float = HARD_CALL_THRESHOLD
) -> Column:
    """Round dosages to packed calls; those more than `threshold` from an integer become missing."""

    def round_dosages(column: pa.Array) -> pa.Array:
        dosages, bounds = flat_dosages(column)
        rounded = np.rint(dosages)
        is_close = np.abs(dosages - rounded) <= np.float64(threshold)
        return calls_as_text(Cells(np.where(is_close, rounded, MISSING), bounds))

    return arrow_udf(round_dosages, "string")(ds)


def count_dosages(ds: Column | str) -> Column:
    """Count the non-missing dosages in each row; null if `ds` is null."""

    def count(column: pa.Array) -> pa.Array:
        dosages, bounds = flat_dosages(column)
        cum_counts = np.cumulative_sum(
            ~np.isnan(dosages), dtype=np.int32, include_initial=True
        )
        return pa.array(
            np.diff(cum_counts[bounds]),
            mask=column.is_null().to_numpy(zero_copy_only=False),
        )

    return arrow_udf(count, "int")(ds)


def reordered_calls(gt: Column | str, places: Column | str) -> Column:
    """Return packed calls reordered by the big-endian 32-bit indices in `places`.

    An index of -1 gives a missing call. Rows with empty `places` are left unchanged.
    """

    def reorder(column: pa.Array, indices: pa.Array) -> pa.Array:
        return calls_as_text(_reorder_cells(flat_calls(column), indices, MISSING))

    return arrow_udf(reorder, "string")(gt, places)


def reordered_dosages(ds: Column | str, places: Column | str) -> Column:
    """Return packed dosages reordered by `places`; see `reordered_calls`."""

    def reorder(column: pa.Array, indices: pa.Array) -> pa.Array:
        indices = pc.if_else(column.is_null(), b"", indices)
        return _reorder_cells(flat_dosages(column), indices, np.nan).as_bytes(
            null_rows=column.is_null()
        )

    return arrow_udf(reorder, "binary")(ds, places)


def cross_counts(a: Column | str, b: Column | str) -> Column:
    """Cross-tabulate the calls of `a` and `b` into a flat 4x4 table per row; see `count_where`."""

    def tabulate(left: pa.Array, right: pa.Array) -> pa.Array:
        calls = flat_calls(left)
        offsets = 16 * np.arange(len(left) + 1)
        bins = calls.per_cell(offsets[:-1]) + (
            4 * calls.values + flat_calls(right).values
        )
        return Cells(np.bincount(bins, minlength=offsets[-1]), offsets).as_lists()

    return arrow_udf(tabulate, "array<long>")(a, b)


def count_where(counts_col: str, a: Sequence[int], b: Sequence[int]) -> Column:
    """Sum the `cross_counts` entries whose first call is in `a` and whose second is in `b`."""
    return sum(
        (col(counts_col)[4 * call_a + call_b] for call_a in a for call_b in b), lit(0)
    )


def _convert_columns(
    genotypes: DataFrame, converters: dict[str, tuple], from_arrays: bool
) -> DataFrame:
    return genotypes.withColumns(
        {
            field.name: arrow_udf(*converters[field.name])(field.name)
            for field in genotypes.schema
            if field.name in converters
            and isinstance(field.dataType, ArrayType) == from_arrays
        }
    )


def _pack_calls(gt: pa.Array) -> pa.Array:
    return calls_as_text(flat_calls(gt))


def _pack_dosages(ds: pa.Array) -> pa.Array:
    return flat_dosages(ds).as_bytes(null_rows=ds.is_null())


def _unpack_calls(gt: pa.Array) -> pa.Array:
    calls = flat_calls(gt)
    return calls.as_lists(null_cells=calls.values == MISSING)


def _unpack_dosages(ds: pa.Array) -> pa.Array:
    dosages = flat_dosages(ds)
    return dosages.as_lists(null_cells=np.isnan(dosages.values), null_rows=ds.is_null())


def _flip_calls(gt: pa.Array, flips: pa.Array) -> pa.Array:
    calls = flat_calls(gt)
    is_flipped = calls.per_cell(flips.to_numpy(zero_copy_only=False)) & (
        calls.values != MISSING
    )
    return calls_as_text(
        Cells(np.where(is_flipped, 2 - calls.values, calls.values), calls.bounds)
    )


def _flip_dosages(ds: pa.Array, flips: pa.Array) -> pa.Array:
    dosages = flat_dosages(ds)
    is_flipped = dosages.per_cell(flips.to_numpy(zero_copy_only=False))
    values = np.where(is_flipped, 2 - dosages.values, dosages.values)
    return Cells(values, dosages.bounds).as_bytes(null_rows=ds.is_null())


def _reorder_cells(cells: Cells, packed_indices: pa.Array, fill_value: float) -> Cells:
    needs_reorder = (
        pc.not_equal(packed_indices, b"").fill_null(True).to_numpy(zero_copy_only=False)
    )
    if not needs_reorder.any():
        return cells
    indices = flat_bytes(packed_indices, ">i4")
    source_indices = indices.per_cell(cells.bounds[:-1]) + indices.values
    source_indices[indices.values < 0] = len(cells.values)
    padded_values = np.append(cells.values, np.array(fill_value, cells.values.dtype))
    reordered = Cells(padded_values.take(source_indices, mode="clip"), indices.bounds)
    return flat_bytes(
        pc.if_else(needs_reorder, reordered.as_bytes(), cells.as_bytes()),
        cells.values.dtype,
    )
