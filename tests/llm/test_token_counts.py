"""Tests for tokenization and token length statistics."""

import math
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genotally.llm import queries
from genotally.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncated_totals,
)
from genotally.llm.tokenizing import Encoder
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import with_colliding_columns

TEXT_FRAGMENTS = [
    *"   \n\n\t\x0b\x00\x1c\x85\xa0 ́aAΣéÉß×1.,!'’語😀",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.mark.parametrize("by_words", [True, False])
@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_whole_text_tokenization(file, by_words):
    encoder = Encoder(file, by_words=by_words)
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    @example(["\n\n<|endoftext|>"])
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(texts, pa.string())).rows()
        assert [ids.tolist() for ids in actual] == expected

    assert_token_ids_match()


def test_profile_matches_brute_force(spark, corpus, token_ids, like_a_cluster):
    data_dir, rows = corpus
    lengths = sorted(len(token_ids(row["text"])) for row in rows)
    profile = queries.token_length_profile(spark, data_dir)
    assert collect_sorted_rows(profile) == [
        (
            limit,
            lengths.count(limit),
            sum(n > limit for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]
    limits = [0, 1, 100, 777, 2048, 10**9]
    quantiles = [0, 0.25, 0.5, 0.875, 1]
    assert compute_truncated_totals(profile, limits) == [
        sum(min(n, limit) for n in lengths) for limit in limits
    ]
    assert compute_length_quantiles(profile, quantiles) == [
        lengths[max(0, math.ceil(quantile * len(lengths)) - 1)]
        for quantile in quantiles
    ]


def test_histogram_counts_duplicate_and_null_rows(documents):
    docs_df = with_colliding_columns(
        documents([{"text": "a cat"}] * 3 + [{}, {"text": ""}]), "length"
    )
    assert collect_sorted_rows(
        compute_length_histogram(docs_df, Encoder(queries.TOKENIZER_FILE))
    ) == [(0, 2), (2, 3)]


def test_empty_table(documents):
    profile = compute_length_profile(
        compute_length_histogram(documents([]), Encoder(queries.TOKENIZER_FILE))
    )
    assert profile.count() == 0
    assert (
        compute_truncated_totals(profile, [5]),
        compute_length_quantiles(profile, [0.5]),
    ) == ([0], [None])
