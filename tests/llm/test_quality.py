"""Tests for quality signals and the label model."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from genotally.llm import queries
from genotally.llm.quality import fit_label_model, score_quality
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    random_text,
    with_colliding_columns,
    split_words,
)


def compute_base_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[i:] for i in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    predictions = collect_by_doc_id(queries.quality_verdicts(spark, data_dir))
    assert len(predictions) == len(rows)
    for row in rows:
        actual, expected = predictions[row["doc_id"]], compute_base_counts(row["text"])
        assert {name: actual[name] for name in expected} == expected
        assert actual["kept"] == (not actual["base_failed"] and actual["p_good"] >= 0.5)


def test_predictions_agree_with_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        collect_sorted_rows(
            scored_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_accuracies_are_recovered_without_labels(table):
    generator = np.random.default_rng(3)
    true_accuracies = {
        "a": (0.95, 0.9),
        "b": (0.8, 0.7),
        "c": (0.9, 0.6),
        "d": (0.7, 0.95),
        "e": (0.5, 0.5),
    }
    is_good = generator.random(200_000) < 0.65
    votes = [
        np.where(
            generator.random(len(is_good)) < 0.3,
            None,
            (generator.random(len(is_good)) < np.where(is_good, *accuracies))
            == is_good,
        )
        for accuracies in true_accuracies.values()
    ]
    pattern_counts = [
        (dict(zip(true_accuracies, pattern)), n)
        for pattern, n in Counter(zip(*votes)).items()
    ]
    fields = ", ".join(f"{rule}: boolean" for rule in true_accuracies)
    model = fit_label_model(
        table(f"votes struct<{fields}>, count long", pattern_counts)
    )
    assert model.good_share == pytest.approx(0.65, abs=0.02)
    for rule, accuracies in true_accuracies.items():
        assert model.accuracies[rule] == pytest.approx(accuracies, abs=0.02)


def test_single_negative_vote_does_not_reject_document_in_clean_corpus(documents, rng):
    texts = [random_text(rng, rng.randint(25, 200)) for _ in range(200)]
    texts.append(random_text(rng, 100) + "\nsee also" * 3)
    scored_df, _ = score_quality(documents(texts))
    assert collect_sorted_rows(
        scored_df.where("NOT votes.repeated_lines"), "doc_id"
    ) == [(200,)]
    assert scored_df.where("NOT kept").count() == 0


def test_handles_edge_case_rows(documents, rng, like_a_cluster):
    rows = [{"doc_id": 1, "text": random_text(rng, 80)}] * 2 + [
        {},
        {"doc_id": 1, "text": ""},
    ]
    scored_df, _ = score_quality(
        with_colliding_columns(documents(rows), "kept", "n_words", "votes")
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_words", "kept") == [
        (None, 0, False),
        (1, 0, False),
        (1, 80, True),
        (1, 80, True),
    ]
    assert_colliding_columns_preserved(scored_df)
    assert score_quality(documents([]))[0].count() == 0


def test_scoring_evaluates_udf_once_without_shuffle(spark, test_data, capsys):
    scored_df, _ = score_quality(
        queries.read_corpus_table(spark, str(test_data / "sf0.001"))
    )
    scored_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
