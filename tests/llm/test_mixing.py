"""Tests for mixing sources according to target weights."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from genotally.llm import queries
from genotally.llm.mixing import mix_sources, repeat_rows, assign_cyclic_weights
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    with_colliding_columns,
    split_words,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[s]
        }
        if not capped_targets:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, corpus):
    data_dir, rows = corpus
    mix = collect_by_doc_id(queries.source_mix(spark, data_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        actual, source = mix[row["doc_id"]], row["source"]
        assert actual["size"] == len(split_words(row["text"]))
        assert actual["taken"] in (0, actual["size"], 2 * actual["size"])
        sizes[source] += actual["size"]
        sampled_sizes[source] += actual["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], actual["size"])
    targets = redistributed_targets(sizes)
    for row in rows:
        assert mix[row["doc_id"]]["source_size"] == sizes[row["source"]]
        assert mix[row["doc_id"]]["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_samples_are_nested_exact_and_independent_of_partitioning(
    spark, table, like_a_cluster
):
    source = when(col("id") % 3 == 0, "small").otherwise("hot").alias("source")
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), source, lit(1).alias("size")
    )
    weights_df = table(WEIGHTS_SCHEMA, [("hot", 1.0), ("small", 1.0)])
    budgets = [0.1, 0.9, 1.2, 9]
    mix = collect_sorted_rows(
        mix_sources(docs_df, weights_df, budgets, 1.5), "doc_id", "source", "copies"
    )
    assert all(copies == sorted(copies) for *_, copies in mix)
    totals = {"small": [1500, 13500, 15000, 15000], "hot": [1500, 13500, 21000, 30000]}
    for name, expected in totals.items():
        assert (
            list(map(sum, zip(*(copies for _, s, copies in mix if s == name))))
            == expected
        )
    repartitioned_mix_df = mix_sources(docs_df.repartition(7), weights_df, [0.9], 1.5)
    assert collect_sorted_rows(repartitioned_mix_df, "doc_id", "copies") == [
        (i, [copies[1]]) for i, _, copies in mix
    ]


def test_handles_edge_case_rows(table):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, None, 20),
        (2, "none", 40),
        (3, "zero", None),
    ]
    docs_df = with_colliding_columns(
        table(SIZED_DOCUMENTS_SCHEMA, rows), "copies", "targets", "weight", "draw"
    )
    weights_df = table(
        WEIGHTS_SCHEMA, [("a", 2.0), (None, 1.0), ("zero", 5.0), ("absent", 9.0)]
    )
    mix_df = mix_sources(docs_df, weights_df, [0.75], 2)
    assert collect_sorted_rows(
        mix_df, "doc_id", "source_size", "targets", "copies"
    ) == [
        (None, 20, [20.0], [1]),
        (1, 20, [40.0], [2]),
        (1, 20, [40.0], [2]),
        (2, 40, [0.0], [0]),
        (3, 0, [0.0], [0]),
    ]
    repeated_df = repeat_rows(mix_df, col("copies")[0])
    assert collect_sorted_rows(repeated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (1,),
        (1,),
    ]
    assert_colliding_columns_preserved(repeated_df)


def test_empty_table(table):
    empty_df = table(SIZED_DOCUMENTS_SCHEMA, [])
    assert (
        mix_sources(empty_df, assign_cyclic_weights(empty_df, [1]), [1.0], 2).count()
        == 0
    )
