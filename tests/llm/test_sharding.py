"""Tests for partitioning a corpus into shards balanced by byte size."""

import zlib
from collections import Counter

import pytest

from genotally.llm import queries
from genotally.llm.sharding import assign_shards, document_bytes, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)


def assert_balanced(assignments: list[tuple[int, int, int]], n_shards: int) -> None:
    """Assert that sorted (shard, slot, size) rows have consecutive slots and balanced shard sizes."""
    sizes, counts = Counter(), Counter()
    for shard, slot, size in assignments:
        assert 0 <= shard < n_shards and slot == counts[shard]
        sizes[shard] += size
        counts[shard] += 1
    mean = sizes.total() / n_shards
    tolerance = max(0.001 * mean, *(size for *_, size in assignments))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(n_shards))


def test_shards_are_balanced(spark, corpus, capsys):
    data_dir, rows = corpus
    result = queries.balanced_shards(spark, data_dir)
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_balanced(collect_sorted_rows(result, "shard", "slot", "size"), 8)
    assert_no_python_udfs(result, capsys)


@pytest.mark.parametrize("n_shards", [1, 7])
def test_splits_hot_key_and_colocates_small_groups(documents, rng, n_shards):
    texts = (
        [random_text(rng, 3) for _ in range(2000)] * 2
        + ["the same again"] * 3000
        + ["x" * 60]
    )
    result = assign_shards(documents(texts), n_shards, part_bytes=2000)
    assert_balanced(
        collect_sorted_rows(result, "shard", "slot", document_bytes()), n_shards
    )
    shards_per_text = Counter(
        text for text, _ in set(collect_sorted_rows(result, "text", "shard"))
    )
    assert [text for text, n in shards_per_text.items() if n > 1] == [
        "the same again"
    ] * (n_shards > 1)


def test_shuffles_documents_once(documents, capsys):
    assign_shards(documents(["a", "b", "c"]), 2).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_edge_case_rows_round_trip_through_parquet(spark, documents, tmp_path):
    rows = [{"doc_id": 1, "text": "twice"}] * 2 + [{}, {"doc_id": 2, "text": ""}]
    result = assign_shards(with_colliding_columns(documents(rows), "shard", "slot"), 8)
    assert_colliding_columns_preserved(result)
    assignments = collect_sorted_rows(result, "doc_id", "shard", "slot")
    assert len(assignments) == 4 and assignments[2] == (
        1,
        assignments[1][1],
        assignments[1][2] + 1,
    )
    write_shards(result, f"{tmp_path}/shards")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard", "slot"
        )
        == assignments
    )


def test_empty_table(documents):
    assert assign_shards(documents([]), 8).count() == 0
