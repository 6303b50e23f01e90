"""Tests for language identification."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from genotally.llm import queries
from genotally.llm.language import identify_languages, fit_language_model
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    random_text,
    with_colliding_columns,
)


def features(word: str, n: int) -> list[str]:
    ngrams = [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
    return [ngram for ngram in ngrams if ngram != " "] if n else [word]


def backoff_scores(training_texts: dict[str, str], text: str) -> np.ndarray:
    counts = defaultdict(Counter)
    for lang, training_text in training_texts.items():
        for n in range(6):
            counts[lang, n].update(
                f for word in training_text.split() for f in features(word, n)
            )

    def score_word(word: str) -> np.ndarray:
        for n in 0, 5, 4, 3, 2, 1:
            counters = [counts[lang, n] for lang in training_texts]
            known_features = [
                f for f in features(word, n) if any(counter[f] for counter in counters)
            ]
            if known_features:
                probs = [
                    [c[f] / c.total() if c[f] else 1e-6 for c in counters]
                    for f in known_features
                ]
                return np.log(probs).mean(axis=0)
        return np.zeros(len(training_texts))

    likelihoods = np.exp(np.mean([score_word(word) for word in text.split()], axis=0))
    return likelihoods / likelihoods.sum()


def test_scores_match_brute_force(documents, rng):
    training_texts = {
        "aa": random_text(rng, 200, "abcdé"),
        "bb": random_text(rng, 150, "cdefg"),
        "cc": "ab ab gg",
    }
    model = fit_language_model(
        documents([{"lang": k, "text": v} for k, v in training_texts.items()])
    )
    texts = [random_text(rng, rng.randint(1, 6), "abcdéefgz") for _ in range(40)] + [
        "ab",
        "zz ab",
    ]
    predictions = collect_by_doc_id(identify_languages(documents(texts), model))
    for doc_id, text in enumerate(texts):
        scores = dict(zip(training_texts, backoff_scores(training_texts, text)))
        assert predictions[doc_id]["score"] == pytest.approx(
            max(scores.values()), abs=1e-3
        )
        assert predictions[doc_id]["score"] == pytest.approx(
            scores[predictions[doc_id]["lang_pred"]], abs=1e-3
        )


def test_held_out_accuracy(spark, corpus):
    data_dir, rows = corpus
    predictions = collect_by_doc_id(queries.predicted_languages(spark, data_dir))
    is_correct = []
    for row in rows:
        prediction = predictions[row["doc_id"]]
        has_letter = bool(regex.search(r"\p{L}", row["text"] or ""))
        assert prediction["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
        )
        assert (prediction["lang_pred"] != "und") == has_letter and 0 <= prediction[
            "score"
        ] <= 1
        if prediction["held_out"] and has_letter and row["lang"]:
            is_correct.append(prediction["lang_pred"] == row["lang"])
    assert np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.001")
    baseline_df = queries.predicted_languages(spark, data_dir)
    joined_df = queries.read_corpus_table(spark, data_dir).join(baseline_df, "doc_id")
    mislabelled_df = joined_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.predicted_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(baseline_df)


def test_handles_edge_case_texts(documents):
    training_rows = [
        {"lang": "bb", "text": "xyz"},
        {"lang": "aa", "text": "abc"},
        {"text": "дом"},
    ]
    model = fit_language_model(documents([*training_rows, {"lang": "cc"}]))
    texts = [None, "", "1 2 ́", "дом", "abc " * 3000 + "XYZ! " * 4000, {"text": "abc"}]
    result = identify_languages(
        with_colliding_columns(documents(texts + texts[-1:]), "score"), model
    )
    assert collect_sorted_rows(result, "doc_id", "lang_pred", F.round("score", 1)) == [
        (None, "aa", 1.0),
        (None, "aa", 1.0),
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "aa", 0.5),
        (4, "bb", 0.9),
    ]
    assert_colliding_columns_preserved(result)


def test_empty_tables(documents):
    model = fit_language_model(documents([]))
    assert collect_sorted_rows(
        identify_languages(documents(["abc"]), model), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents([]), model).count() == 0
