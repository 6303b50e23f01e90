"""Bottom-k sketches and exact intersection sizes for sets of word shingles.

A text's shingles are its distinct `shingle_words`-word n-grams after ASCII lowercasing. A shorter
text has a single shingle containing all its words, and a text with no words has none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from genotally.llm.words import Words, mix_uint64, map_text_batches, concat_ranges
from genotally.runtime.cells import Cells


def compute_sketch(text: Column | str, shingle_words: int, k: int) -> Column:
    """Return a struct of the shingle set's `size`, `digest` and `sketch` (`k` smallest hashes)."""

    def compute(texts: pa.Array) -> pa.StructArray:
        shingle_sets = _hash_shingles(texts, shingle_words)
        set_sizes = np.diff(shingle_sets.bounds)
        sketch_sizes = np.minimum(set_sizes, k)
        min_hashes = shingle_sets.values[
            concat_ranges(shingle_sets.bounds[:-1], sketch_sizes)
        ]
        fields = {
            "size": set_sizes,
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
            ),
            "sketch": Cells(
                min_hashes, np.concatenate([[0], sketch_sizes.cumsum()])
            ).as_lists(),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_text_batches(
        compute, "struct<size: long, digest: binary, sketch: array<long>>", text
    )


def count_shared_shingles(
    left: Column | str, right: Column | str, shingle_words: int
) -> Column:
    """Count the distinct shingles shared by two texts, comparing words rather than hashes."""

    def iter_counts(left_texts: pa.Array, right_texts: pa.Array) -> Iterator[int]:
        cached_text, cached_shingles = None, set()
        for left_text, right_text in zip(
            left_texts.cast(pa.binary()), right_texts.cast(pa.binary())
        ):
            if right_text != cached_text:
                cached_text = right_text
                cached_shingles = set(_iter_shingles(right_text.as_py(), shingle_words))
            yield len(
                cached_shingles.intersection(
                    _iter_shingles(left_text.as_py(), shingle_words)
                )
            )

    def compute(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(iter_counts(left_texts, right_texts), pa.int64())

    return arrow_udf(compute, "long").asNondeterministic()(left, right)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[tuple[bytes, ...]]:
    words = text.lower().split()
    return zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Cells:
    """Return each text's distinct 64-bit shingle hashes in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_words), 0)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(
        words.bounds[:-1] + shingle_words * np.arange(len(texts)), n_shingles
    )
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(shingle_words):
        hashes = mix_uint64(hashes + padded[starts + offset])
    shingles = Cells(hashes.view(np.int64), np.concatenate([[0], n_shingles.cumsum()]))
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(hashes), dtype=bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[shingles.bounds[:-1][n_shingles > 0]] = True
    return Cells(
        shingles.values[is_first],
        np.searchsorted(np.flatnonzero(is_first), shingles.bounds),
    )
