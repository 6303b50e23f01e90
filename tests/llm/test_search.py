"""Tests for exact top-k search."""

import math

import duckdb
import pytest

from genotally.llm import queries, sql
from genotally.llm.search import top_k
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def assert_matches_sql(spark, data_dir, file_pattern) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{file_pattern}").create_view("embeddings")
    expected = connection.sql(sql.NEAREST_EMBEDDINGS).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(
        queries.nearest_embeddings(spark, str(data_dir)).toArrow(), expected
    )


def test_sample_matches_sql(spark, test_data):
    assert_matches_sql(spark, test_data / "sf0.01", "embeddings.parquet")


def test_excludes_invalid_vectors(spark, table, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (-50, [1.0, 1.0]),
        (50, None),
        (100, [math.nan, 1.0]),
        (1, [-math.inf, 1.0]),
        (2, [None, 1.0]),
        (3, []),
        (4, [0.25, 0.25, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = table("vec_id long, embedding array<float>", rows)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(spark, tmp_path, "embeddings.parquet/*.parquet")


def test_many_tiles_and_ties_match_brute_force(table, rng):
    rows = [(i, [rng.randint(-1, 1) for _ in range(3)]) for i in range(120)]
    rows += rows[:5]
    query_rows = rows[:20] + rows[:2]
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query_vector in rows[:20]
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-math.sumprod(query_vector, vector), i)
                for i, vector in rows
                if i != query_id
            )[:7],
            1,
        )
    ]
    candidates = with_colliding_columns(
        table(VECTORS_SCHEMA, rows), "score", "shard", "number"
    )
    assert (
        collect_sorted_rows(
            top_k(
                table(VECTORS_SCHEMA, query_rows), candidates, 7, tile_rows=9, fan_in=2
            )
        )
        == expected
    )


def test_large_scores_are_exact_up_to_64_bits(table):
    rows = [(1, [2**31 + 1]), (2, [2**31 - 1]), (3, [2**62]), (4, [-(2**63)])]
    result = top_k(
        table(VECTORS_SCHEMA, rows[:1]), table(VECTORS_SCHEMA, rows), 9, skip_own=False
    )
    assert collect_sorted_rows(result, "rank", "vec_id", "score") == [
        (1, 3, 2**63 - 1),
        (2, 1, (2**31 + 1) ** 2),
        (3, 2, 2**62 - 1),
        (4, 4, 1 - 2**63),
    ]


@pytest.mark.parametrize(
    "asked, rows", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])],) * 2]
)
def test_returns_no_rows_for_empty_input_or_self_match(table, asked, rows):
    assert (
        top_k(table(VECTORS_SCHEMA, asked), table(VECTORS_SCHEMA, rows), 3).count() == 0
    )
