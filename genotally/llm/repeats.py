"""Exact substring deduplication: remove all repeated passages in a corpus using a suffix array.

A window is a substring of `min_bytes` bytes at a given offset. It is repeated if it is a common
prefix of its suffix and an adjacent one in the suffix array. `suffixes` builds that array with the
difference-cover algorithm, after a prefilter has reduced the input without losing any matches:

A window's fingerprint is the minimum hash of its fixed-length substrings (its minimizer). Windows
that share a minimizer position form a piece. Identical windows therefore fall in different pieces
with the same fingerprint, so pieces with a unique fingerprint are skipped. Duplicate pieces,
identified by 128 hash bits, are counted rather than sorted repeatedly: all their windows are
repeated, and a single representative is sorted if a different piece shares their fingerprint.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from genotally.errors import InputError
from genotally.llm.blocks import Block, block_to_batch, read_blocks
from genotally.llm.columns import join_lookup, document_key
from genotally.llm.record_sort import (
    REQUEST_SCHEMA,
    RecordSorter,
    SortedRange,
    to_byte_strings,
)
from genotally.llm.suffixes import find_repeated_prefixes
from genotally.llm.words import mix_uint64, concat_ranges
from genotally.llm.workspace import Workspace, store
from genotally.runtime.memory import releasing

_FINGERPRINT_BYTES, _DIGEST_BYTES = 6, 10
_WINDOWS_PER_BATCH = 2**14
_IS_REPEATED, _NEEDS_SORTING = 1, 2
_SPAN_SCHEMA = "struct<start: long, end: long>"


class _ExcerptBatch(NamedTuple):
    """Concatenated text excerpts. `origins` has one row per excerpt: the two document key hashes,
    the start offset in the document and the window count."""

    data: bytes
    origins: np.ndarray

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start offset of each window in `data`."""
        n_windows = self.origins[:, 3]
        sizes = n_windows + window_size - 1
        return concat_ranges(np.cumsum(sizes) - sizes, n_windows)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = 2**20,
    range_records: int = 2**18,
) -> DataFrame:
    """Remove every byte of `text` covered by a repeated substring of `min_bytes` bytes.

    Full texts are compared as UTF-8. All occurrences are removed, including overlapping ones and
    those within one document; matches never cross document boundaries. Adds `removed` (maximal
    byte spans, zero-based and end-exclusive), `kept_bytes` (the remaining bytes) and `kept_text`
    (the remaining text, without partial characters at span boundaries). The other parameters limit
    task memory and do not affect the result.

    A null text yields no spans, empty `kept_bytes` and null `kept_text`. Duplicate rows count as
    repeats, `doc_id` may be null or non-unique, and empty input produces empty output.
    """
    if min(min_bytes, block_bytes, range_records) < 1:
        raise InputError("min_bytes, block_bytes and range_records must be at least 1")
    sorter = RecordSorter(range_records)
    texts = documents.where(octet_length("text") >= min_bytes).select(
        document_key().alias("key"), col("text").cast("binary").alias("data")
    )
    with Workspace(documents.sparkSession) as workspace:
        pieces = _compare_pieces(texts, min_bytes, block_bytes, sorter, workspace)
        duplicate_spans = workspace.store(
            _get_flagged_spans(pieces, _IS_REPEATED, min_bytes)
        )
        candidates = workspace.store(
            _collect_spans(
                _get_flagged_spans(pieces, _NEEDS_SORTING, min_bytes), "spans"
            )
        )
        workspace.release(pieces)
        suffix_blocks = workspace.store(
            _build_suffix_blocks(texts, candidates, min_bytes, block_bytes)
        )
        matches = find_repeated_prefixes(
            suffix_blocks.drop("origins"), min_bytes, sorter, workspace
        )
        matches_with_origins = matches.join(
            suffix_blocks.select("block", "origins"), "block"
        )
        spans = duplicate_spans.union(
            _get_flagged_spans(matches_with_origins, _IS_REPEATED, min_bytes)
        )
        removed_spans = store(_collect_spans(_merge_spans(spans), "removed"))
    spans_or_empty = coalesce("removed", array().cast(f"array<{_SPAN_SCHEMA}>"))
    annotated = join_lookup(documents, document_key(), removed_spans).withColumn(
        "removed", spans_or_empty
    )
    return annotated.withColumns(
        {
            "kept_bytes": _remaining_text(whole_characters=False).cast("binary"),
            "kept_text": when(
                isnotnull("text"), _remaining_text(whole_characters=True)
            ),
        }
    )


def _compare_pieces(
    texts: DataFrame,
    window_size: int,
    block_bytes: int,
    sorter: RecordSorter,
    workspace: Workspace,
) -> DataFrame:
    """Return blocks whose `answers` flag exact duplicate pieces and those needing a suffix sort."""

    @releasing
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts in _batch_excerpts(batches, window_size, block_bytes):
            n_windows, records = _pieces(excerpts, window_size)
            request = sorter.request(records)
            block = {
                "origins": excerpts.origins,
                "n_windows": n_windows.astype(np.min_scalar_type(n_windows.max())),
                "is_first": _is_first_occurrence(request["places"]),
            }
            yield block_to_batch(block | request)

    requests = texts.withColumn("start", lit(0)).mapInArrow(
        build_requests,
        f"origins binary, n_windows binary, is_first binary, {REQUEST_SCHEMA}",
    )
    requests_with_id = requests.withColumn("block", monotonically_increasing_id())
    return sorter.run(requests_with_id, _classify_pieces, workspace)


def _batch_excerpts(
    batches: Iterator[pa.RecordBatch], window_size: int, block_bytes: int
) -> Iterator[_ExcerptBatch]:
    """Batch rows to about `block_bytes`, splitting long rows with overlap so no window is lost."""
    chunks, origins, n_bytes = [], [], 0
    for batch in batches:
        for key, start, data in zip(
            batch["key"], batch["start"].to_pylist(), batch["data"]
        ):
            data = memoryview(data.as_buffer())
            for offset in range(0, len(data) - window_size + 1, block_bytes):
                chunks.append(data[offset : offset + block_bytes + window_size - 1])
                origins.append(
                    (
                        *key.as_py().values(),
                        start + offset,
                        len(chunks[-1]) - window_size + 1,
                    )
                )
                n_bytes += len(chunks[-1])
                if n_bytes >= block_bytes:
                    yield _ExcerptBatch(b"".join(chunks), np.array(origins))
                    chunks, origins, n_bytes = [], [], 0
    if chunks:
        yield _ExcerptBatch(b"".join(chunks), np.array(origins))


def _pieces(excerpts: _ExcerptBatch, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window count and sort record (fingerprint plus content digest)."""
    data = np.frombuffer(excerpts.data, np.uint8)
    offsets = excerpts.window_starts(window_size)
    batch_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
    results = [
        _compute_fingerprints(
            data[i : i + _WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        for i in batch_starts
    ]
    fingerprints, is_min_at_start = (
        np.concatenate(arrays)[offsets] for arrays in zip(*results)
    )
    is_same_piece = (
        (fingerprints[1:] == fingerprints[:-1])
        & ~is_min_at_start[:-1]
        & (np.diff(offsets) == 1)
    )
    first_windows = np.flatnonzero(np.concatenate([[True], ~is_same_piece]))
    starts = offsets[first_windows]
    n_windows = np.diff(first_windows, append=len(offsets))
    slices = map(
        slice, starts.tolist(), (starts + n_windows + window_size - 1).tolist()
    )
    digests = b"".join(xxhash.xxh3_128_digest(excerpts.data[piece]) for piece in slices)
    fields = [
        mix_uint64(fingerprints[first_windows])
        .view(np.uint8)
        .reshape(len(first_windows), -1)[:, :_FINGERPRINT_BYTES],
        np.frombuffer(digests, np.uint8).reshape(len(first_windows), -1)[
            :, :_DIGEST_BYTES
        ],
    ]
    return n_windows, np.hstack(fields)


def _compute_fingerprints(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's fingerprint and whether it is the hash of its first substring."""
    hashes, width = data.astype(np.uint64), 1
    for multiplier in (
        mix_uint64(np.arange(1, (3 * window_size // 4).bit_length(), dtype=np.uint64))
        | 1
    ):
        hashes = hashes[:-width] * multiplier + hashes[width:]
        width = 2 * width
    min_hashes = hashes
    n_covered = 1
    n_substrings = window_size - width + 1
    while step := min(n_covered, n_substrings - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _classify_pieces(part: SortedRange) -> np.ndarray:
    fingerprints = to_byte_strings(part.records[:, :_FINGERPRINT_BYTES])
    # Treat boundary fingerprints as shared, since they may also occur in an adjacent range.
    is_shared = np.concatenate([[True], fingerprints[1:] == fingerprints[:-1], [True]])
    needs_sorting = (is_shared[:-1] | is_shared[1:])[
        part.places
    ] & _is_first_occurrence(part.places)
    is_repeated = part.is_multiple | (np.bincount(part.places) > 1)[part.places]
    return (is_repeated * _IS_REPEATED + needs_sorting * _NEEDS_SORTING).astype(
        np.uint8
    )[:, None]


def _is_first_occurrence(indices: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each value. All values must be less than `len(indices)`."""
    positions = np.arange(len(indices))
    first_positions = np.full(len(indices), len(indices))
    np.minimum.at(first_positions, indices, positions)
    return first_positions[indices] == positions


def _build_suffix_blocks(
    texts: DataFrame, candidates: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Convert candidate spans to blocks for `suffixes`, marking only window starts as `wanted`."""

    @releasing
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts in _batch_excerpts(batches, window_size, block_bytes):
            symbols = np.frombuffer(excerpts.data, np.uint8)[:, None]
            is_window_start = np.zeros(len(symbols), dtype=bool)
            is_window_start[excerpts.window_starts(window_size)] = True
            yield block_to_batch(
                {
                    "origins": excerpts.origins,
                    "wanted": is_window_start,
                    "symbols": symbols,
                }
            )

    def extract_excerpt(span: Column) -> Column:
        data = _slice_bytes(col("data"), span.start, span.end)
        return struct(span.start.alias("start"), data.alias("data"))

    return (
        join_lookup(texts, col("key"), candidates, "inner")
        .select("key", inline(transform("spans", extract_excerpt)))
        .mapInArrow(build_blocks, "origins binary, wanted binary, symbols binary")
        .withColumn("block", monotonically_increasing_id())
    )


def _get_flagged_spans(
    result_blocks: DataFrame, flag: int, window_size: int
) -> DataFrame:
    """Return the byte span (`key`, `start`, `end`) of each run of windows with `flag` set."""

    @releasing
    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            *key_hashes, excerpt_starts, n_windows = block["origins"].T
            bounds = np.concatenate([[0], np.cumsum(n_windows)])
            flagged = _get_flagged_windows(block, flag)
            continues_run = np.concatenate(
                [[False], flagged[:-1] & flagged[1:], [False]]
            )
            continues_run[bounds] = False
            first_windows = np.flatnonzero(flagged & ~continues_run[:-1])
            last_windows = np.flatnonzero(flagged & ~continues_run[1:])
            excerpt_indices = np.searchsorted(bounds, first_windows, "right") - 1
            offsets = excerpt_starts[excerpt_indices] - bounds[excerpt_indices]
            keys = pa.StructArray.from_arrays(
                key_hashes, ["id_hash", "text_hash"]
            ).take(excerpt_indices)
            starts = first_windows + offsets
            ends = last_windows + offsets + window_size
            yield pa.record_batch({"key": keys, "start": starts, "end": ends})

    schema = "key struct<id_hash: long, text_hash: long>, start long, end long"
    return result_blocks.mapInArrow(extract_spans, schema)


def _get_flagged_windows(block: Block, flag: int) -> np.ndarray:
    """Return a per-window mask for `flag` from a block's per-window or per-piece results."""
    flagged = (block["answers"].ravel() & flag) != 0
    if flag == _NEEDS_SORTING:
        # Duplicate pieces within a block share a result, but only one needs to be sorted.
        flagged &= block["is_first"]
    return np.repeat(flagged, block.get("n_windows", 1))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _collect_spans(spans: DataFrame, output_column: str) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("key").agg(sorted_spans.alias(output_column))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return data.substr((start + 1).cast("int"), (end - start).cast("int"))


def _is_continuation_byte(data: Column, offset: Column) -> Column:
    return _slice_bytes(data, offset, offset + 1).between(b"\x80", b"\xbf")


def _remaining_text(whole_characters: bool) -> Column:
    """Concatenate the segments of `text` outside the `removed` spans."""

    def concat_segments(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = array(
                *(offset + direction * distance for distance in range(4))
            )
            return get(
                F.filter(candidates, lambda pos: ~_is_continuation_byte(data, pos)), 0
            )

        segments = zip_with(
            array_prepend("removed.end", lit(0).cast("long")),
            array_append("removed.start", length(data).cast("long")),
            lambda start, end: _slice_bytes(
                data, align_offset(start, 1), align_offset(end, -1)
            ).cast("string"),
        )
        return array_join(segments, "")

    # Bind the text to a lambda argument so it is cast to binary once rather than once per segment.
    return transform(array(col("text").cast("binary")), concat_segments)[0]
