"""Tests for splitting documents into pieces and packing them into sequences."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from genotally.errors import InputError
from genotally.llm import queries
from genotally.llm.packing import (
    _run_packing_pass,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from genotally.llm.tokenizing import Encoder
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)

LENGTHS_SCHEMA = "doc_id long, piece int, length long"


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_pieces_match_brute_force_and_are_tightly_packed(spark, corpus, token_ids):
    data_dir, rows = corpus
    expected = sorted(
        (row["doc_id"], n, 2048 * n, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row in rows
        for n, ids in enumerate(itertools.batched([*token_ids(row["text"]), 0], 2048))
    )
    packed_df = queries.packed_pieces(spark, data_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)


def test_every_step_minimises_the_sum_of_squares(rng):
    lengths = [rng.randint(1, 14) for _ in range(300)]
    sequence_ids, _ = _run_packing_pass(np.array(lengths), 20)
    gaps = {}

    def compute_placement_cost(sequence_id, length) -> int:
        updated_gaps = gaps | {sequence_id: gaps.get(sequence_id, 20) - length}
        return sum(n * n for gap, n in Counter(updated_gaps.values()).items() if gap)

    for length, sequence_id in zip(lengths, sequence_ids):
        candidates = [
            "new",
            *(candidate_id for candidate_id, gap in gaps.items() if gap >= length),
        ]
        assert compute_placement_cost(sequence_id, length) == min(
            compute_placement_cost(c, length) for c in candidates
        )
        gaps[sequence_id] = gaps.get(sequence_id, 20) - length


def test_documents_round_trip_through_packed_sequences(
    documents, token_ids, rng, like_a_cluster
):
    rows = [
        {"doc_id": i, "text": random_text(rng, rng.randint(0, 30))} for i in range(60)
    ]
    rows += [rows[0]] * 40 + [{}]
    pieces_df = tokenize_and_split(
        documents(rows), Encoder(queries.TOKENIZER_FILE), 32, end_id=7
    )
    packed_df = pack_pieces(
        with_colliding_columns(pieces_df.withColumnRenamed("start", "at"), "offset"),
        32,
        50,
    )
    assert max(get_sequence_lengths(packed_df)) == 32
    assert_colliding_columns_preserved(packed_df)
    actual = Counter(
        (doc_id, tuple(ids))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        )
    )
    assert actual == Counter(
        (row.get("doc_id"), ids)
        for row in rows
        for ids in itertools.batched([*token_ids(row.get("text")), 7], 32)
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_lengths(table, length):
    with pytest.raises(InputError, match="1 to 20 tokens"):
        pack_pieces(table(LENGTHS_SCHEMA, [(1, 0, length)]), 20)


def test_empty_table(documents):
    pieces_df = tokenize_and_split(documents([]), Encoder(queries.TOKENIZER_FILE), 8, 0)
    assert pack_pieces(pieces_df, 8).count() == 0
