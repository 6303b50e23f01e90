"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from genotally.runtime.cells import Cells, flat_bytes
from genotally.runtime.memory import releasing

_SLICE_BYTES = 2**21
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Text i consists of `distinct[c]` for each c in `codes[bounds[i] : bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        offsets = lists.offsets.to_numpy()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0]
        )
        return words.where(pc.not_equal(words.distinct, ""))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds).astype(np.int64)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: pa.Array) -> "Words":
        """Filter each text's words using a boolean mask over the distinct words."""
        is_selected = np.asarray(mask)[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(~is_selected), self.bounds)
        return Words(
            self.distinct, self.codes[is_selected], self.bounds - n_dropped_before
        )

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        return range_sums(np.asarray(values)[self.codes], self.bounds)

    def replaced(self, replacements: Cells) -> Cells:
        """Return the texts with each distinct word replaced by its row in `replacements`."""
        lists = replacements.as_lists().take(self.codes)
        return Cells(lists.flatten().to_numpy(), lists.offsets.to_numpy()[self.bounds])


def word_count(text: Column | str) -> Column:
    """Count the words in each text."""
    return map_text_batches(_count_words, "long", text)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, a few megabytes of text at a time."""

    @releasing
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[row_slice]) for row_slice in _slices(texts)]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a few megabytes of `text`, or a single oversized text."""
    return (
        batch[row_slice] for batch in batches for row_slice in _slices(batch["text"])
    )


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `bounds`, which must run from 0 to `len(values)`."""
    sums = np.zeros(len(bounds) - 1, dtype=np.result_type(values, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def _count_words(texts: pa.Array) -> pa.Array:
    data, bounds = flat_bytes(texts.fill_null(""), "uint8")
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[bounds] = False
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(in_word & ~prev_in_word[:-1]), bounds))
    )


def _slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit = _SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, byte_limit, "right")))
        yield slice(start, stop)
        start = stop
