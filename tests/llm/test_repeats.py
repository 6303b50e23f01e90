"""Tests for suffix sorting and the removal of repeated passages."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from genotally.llm import queries
from genotally.llm.blocks import block_to_batch, read_blocks
from genotally.llm.record_sort import RecordSorter
from genotally.llm.repeats import remove_repeats
from genotally.llm.suffixes import rank_prefixes
from genotally.llm.workspace import Workspace
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns


def find_repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    def get_windows(text: bytes) -> list[bytes]:
        return [text[i : i + length] for i in range(len(text) - length + 1)]

    window_counts = Counter(window for text in texts for window in get_windows(text))
    spans = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(get_windows(text)):
            if window_counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def test_removed_bytes_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    texts = [(row["text"] or "").encode() for row in rows]
    expected = []
    for row, text, spans in zip(rows, texts, find_repeated_spans(texts, 200)):
        kept_bytes = bytearray(text)
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (row["doc_id"], len(text), len(text) - len(kept_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("length", [1, 13, 200])
def test_spans_match_brute_force_across_blocks_and_ranges(
    documents, rng, length, like_a_cluster
):
    source_text = "".join(rng.choices("ab\x00é", k=40 * length)) + "ab" * length
    starts = (rng.randrange(len(source_text)) for _ in range(120))
    fragments = [
        source_text[start : start + rng.randint(length // 2, length + 1)]
        for start in starts
    ]
    texts = ["".join(fragments[i : i + 4]) for i in range(0, 100, 4)] + [
        "q".join(fragments[100:])
    ]
    texts += [
        "c" * length,
        "d" * (length + 1),
        "e" * (length - 1),
        "e" * (length - 1),
        texts[0],
    ]
    result = remove_repeats(
        documents(texts), length, block_bytes=5 * length, range_records=256
    )
    actual = [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(result, "doc_id", "removed")
    ]
    assert actual == find_repeated_spans([text.encode() for text in texts], length)


def test_ranks_order_suffixes_by_prefix_across_blocks(spark, rng):
    length, blocks = 30, []
    texts = [
        bytes(rng.choices(b"\x00\xff", [9, 1], k=n)) for n in (30, 31, 500, 501, 502)
    ]
    for block_id, text in enumerate(texts):
        needs_rank = np.arange(len(text)) <= len(text) - length
        symbols = np.frombuffer(text, np.uint8)[:, None]
        blocks.append(
            block_to_batch(
                {"block": block_id, "wanted": needs_rank, "symbols": symbols}
            )
        )
    with Workspace(spark) as workspace:
        blocks_df = spark.createDataFrame(pa.Table.from_batches(blocks))
        ranked = rank_prefixes(blocks_df, length, RecordSorter(64), workspace).toArrow()
    pairs = {
        (texts[block["block"]][start : start + length], bytes(rank))
        for block in read_blocks(ranked.to_batches())
        for start, rank in enumerate(block["answers"])
    }
    prefixes, ranks = zip(*sorted(pairs))
    assert len(set(prefixes)) == len(prefixes) > 500
    assert list(ranks) == sorted(set(ranks))


def test_handles_edge_case_rows(documents):
    rows = [
        (1, "xé12345é"),
        (2, "©12345èy"),
        (3, None),
        (4, ""),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    result = remove_repeats(
        with_colliding_columns(docs_df, "removed", "kept_text", "data"), 5
    )
    assert collect_sorted_rows(result, "doc_id", "kept_bytes", "kept_text") == [
        (None, b"", ""),
        (None, b"", ""),
        (1, b"x\xc3\xa9", "x"),
        (2, b"\xc2\xa8y", "y"),
        (3, b"", None),
        (4, b"", ""),
    ]
    assert_colliding_columns_preserved(result)


def test_empty_table(documents):
    assert remove_repeats(documents([]), 10).count() == 0
