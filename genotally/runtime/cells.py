"""Conversion of calls and dosages between NumPy and Arrow columns in list or packed format."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MISSING = 3
"""Sentinel for a missing call, chosen so every call fits in two bits. A missing dosage is NaN."""

_TWO_BIT_SHIFTS = np.array([0, 2, 4, 6], dtype=np.uint8)


class Cells(NamedTuple):
    """A ragged array of flattened values. Row i spans `bounds[i]` to `bounds[i + 1]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> "Cells":
        """Concatenate row vectors into a ragged array."""
        return cls(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))

    def rows(self) -> list[np.ndarray]:
        """Split the values into one vector per row."""
        return np.split(self.values, self.bounds[1:-1])

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row-level value once per cell in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def as_bytes(self, null_rows: pa.Array | None = None) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return rows if null_rows is None else pc.if_else(null_rows, None, rows)

    def as_lists(
        self, null_cells: np.ndarray | None = None, null_rows: pa.Array | None = None
    ) -> pa.Array:
        """Return an Arrow list array with one list per row."""
        values = pa.array(self.values, mask=null_cells)
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), values, mask=null_rows
        )


def flat_bytes(column: pa.Array | pa.ChunkedArray, dtype: str) -> Cells:
    """Return a zero-copy view of a string or binary column's data as `dtype` values."""
    column = _combine_chunks(column).cast(pa.binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return Cells(values, (bounds - bounds[0]) // values.itemsize)


def flat_calls(gt: pa.Array | pa.ChunkedArray) -> Cells:
    """Decode a `gt` column into flattened calls."""
    if pa.types.is_list(gt.type):
        return Cells(
            pc.list_flatten(gt).fill_null(MISSING).to_numpy(), _list_offsets(gt)
        )
    char_codes, bounds = flat_bytes(gt, "uint8")
    # "." precedes "0" in ASCII, so the uint8 subtraction wraps around and is clamped to MISSING.
    return Cells(np.minimum(char_codes - ord("0"), MISSING).view(np.int8), bounds)


def flat_dosages(ds: pa.Array) -> Cells:
    """Decode a `ds` column into flattened dosages. Null rows are treated as empty."""
    if pa.types.is_list(ds.type):
        values = ds.flatten().cast(pa.float32()).to_numpy(zero_copy_only=False)
        return Cells(values, _list_offsets(ds))
    return flat_bytes(ds, "<f4")


def calls_as_text(calls: Cells) -> pa.Array:
    """Encode each row's calls as a packed string of 0, 1, 2, or `.` for missing."""
    char_codes = calls.values.astype(np.uint8) + ord("0")
    char_codes[calls.values == MISSING] = ord(".")
    return Cells(char_codes, calls.bounds).as_bytes().view(pa.string())


def format_calls(gt: pa.Array, tokens: Sequence[str]) -> pa.Array:
    """Format calls as text, mapping 0, 1, 2 and missing to `tokens` of up to four characters."""
    lookup = np.array(tokens, dtype="S4").view(np.uint32)
    widths = np.array([len(token) for token in tokens], dtype=np.int32)
    calls, bounds = flat_calls(gt)
    text = lookup.take(calls).view(np.uint8)
    if widths.min() == lookup.itemsize:
        return Cells(text, bounds * lookup.itemsize).as_bytes().view(pa.string())
    offsets = np.cumulative_sum(
        widths.take(calls), dtype=np.int32, include_initial=True
    )
    return Cells(text[text != 0], offsets[bounds]).as_bytes().view(pa.string())


def call_matrix(gt: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length rows of calls to a variants-by-samples matrix."""
    calls = flat_calls(gt).values
    return calls.reshape(len(gt), len(calls) // len(gt))


def row_means(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return the mean of each row's valid values as a column vector, or 1 where there are none."""
    counts = valid_mask.sum(axis=1, keepdims=True)
    totals = (values * valid_mask).sum(axis=1, keepdims=True, dtype=np.float64)
    return np.divide(totals, counts, out=np.ones(totals.shape), where=counts > 0)


def centered_calls(calls: np.ndarray) -> np.ndarray:
    """Mean-center the calls in each row, setting missing calls to 0."""
    is_called = calls != MISSING
    return (calls - row_means(calls, is_called)) * is_called


def to_two_bits(calls: np.ndarray) -> bytes:
    """Pack four calls per byte, starting at the least significant bits."""
    padded = np.zeros(-(-calls.size // 4) * 4, dtype=np.uint8)
    padded[: calls.size] = calls.ravel()
    return (
        padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    ).tobytes()


def unpack_two_bit_calls(packed: bytes, count: int) -> np.ndarray:
    """Unpack the first `count` calls from the output of `to_two_bits`."""
    unpacked = np.frombuffer(packed, dtype=np.uint8)[:, None] >> _TWO_BIT_SHIFTS & 3
    return unpacked.ravel()[:count].view(np.int8)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], lengths.cumsum()])
