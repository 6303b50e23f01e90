"""Tests for grouping near-duplicate documents."""

import itertools
import math

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from genotally.llm import near_duplicates, queries, sql
from genotally.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1, "qrstuvwxyz")
    return " ".join(words)


def brute_force_components(texts: list[str], width: int) -> list[tuple[int, int]]:
    shingles = [set(zip(*(text.split()[i:] for i in range(width)))) for text in texts]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return list(enumerate(labels))


def test_groups_match_sql(spark, corpus):
    data_dir, rows = corpus
    connection = duckdb.connect()
    connection.register("documents", pa.Table.from_pylist(rows))
    expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("width", [2, 5])
def test_transitive_and_near_threshold_groups_match_brute_force(
    documents, rng, width, like_a_cluster
):
    texts = [random_text(rng, 200)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 20 // width))
    for n_words in 50, 150, 900:
        original, edits_at_threshold = random_text(rng, n_words), n_words / 9 / width
        edit_counts = (
            round(rng.uniform(0.3, 1.3) * edits_at_threshold) for _ in range(100)
        )
        texts += [apply_random_edits(rng, original, n) for n in edit_counts]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(150)]
    rng.shuffle(texts)
    groups = group_near_duplicates(documents(texts), SimilarityConfig(width))
    assert collect_sorted_rows(
        groups, "doc_id", "component_id"
    ) == brute_force_components(texts, width)


def test_large_group_generates_few_candidate_pairs_per_document(
    documents, rng, monkeypatch
):
    pair_counts = []
    original_filter = near_duplicates._likely
    monkeypatch.setattr(
        near_duplicates,
        "_likely",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_filter(pairs, *args),
    )
    words = random_text(rng, 400).split()
    similar_texts = [apply_random_edits(rng, " ".join(words), 1) for _ in range(1500)]
    below_threshold_texts = [
        " ".join([*words[:350], random_text(rng, 50)]) for _ in range(500)
    ]
    groups = group_near_duplicates(documents(similar_texts + below_threshold_texts))
    assert collect_sorted_rows(groups.where("kept"), "doc_id") == [
        (n,) for n in (0, *range(1500, 2000))
    ]
    assert sum(pair_counts) < 3 * 2000


def test_false_negative_rate_at_threshold_is_negligible(table):
    config, size = SimilarityConfig(), col("size")
    sizes = table("size long", [(n,) for n in (5, 125, 130, 160, 250, 1000, 100_000)])
    for n, min_matches in sizes.select(
        size, config.fewest_sampled(0.8 * size, size)
    ).collect():
        n_sampled, n_shared = min(n, config.sketch_size), 4 * n // 5
        outcome_counts = (
            math.comb(n_shared, i) * math.comb(n - n_shared, n_sampled - i)
            for i in range(n_sampled + 1)
        )
        assert (
            sum(c for i, c in enumerate(outcome_counts) if i < min_matches)
            / math.comb(n, n_sampled)
            < 1e-6 / 3
        )


def test_handles_edge_case_rows(documents):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (7, "A b c d e f"),
        (None, "a b c d e"),
        (8, None),
    ]
    rows += [(9, ""), (None, None), (10, "É"), (11, "é"), (7, "other words")]
    docs_df = documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    groups = group_near_duplicates(
        with_colliding_columns(docs_df, "kept", "component_id"), SimilarityConfig(2)
    )
    assert collect_sorted_rows(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 0, None, True),
        (None, 4, 5, False),
        (5, 4, 5, True),
        (5, 4, 5, True),
        (7, 1, 7, True),
        (7, 5, 5, False),
        (8, 0, 8, True),
        (9, 0, 9, True),
        (10, 1, 10, True),
        (11, 1, 11, True),
    ]
    assert_colliding_columns_preserved(groups)


def test_empty_table(documents):
    assert group_near_duplicates(documents([])).count() == 0
