"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq

from genotally.llm import queries
from genotally.llm.chat import ChatTemplate, render_perspectives
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import assert_no_python_udfs, with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", " ", ">", "$", "|")


def loss_mask_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["mask"]]


def test_renders_each_perspective_of_three_party_conversation(table, capsys):
    turns = [(1, 0, "system", "be kind"), (1, 3, "ann", "ok"), (1, 1, "ann", "hi😀")]
    turns += [(1, 2, "b b", "a $ b"), (1, 4, "cy", "")]
    result = render_perspectives(
        with_colliding_columns(table(TURNS_SCHEMA, turns), "mask", "end"),
        SHORT_TEMPLATE,
    )
    rows = result.toArrow().to_pylist()
    assert {
        row["perspective"]: (row["text"], loss_mask_texts(row)) for row in rows
    } == {
        "ann": (
            "<system>be kind$|<assistant>hi😀$|<user b_b>a $ b$|<assistant>ok$|<user cy>$|",
            ["hi😀$", "ok$"],
        ),
        "b b": (
            "<system>be kind$|<user ann>hi😀$|<assistant>a $ b$|<user ann>ok$|<user cy>$|",
            ["a $ b$"],
        ),
        "cy": (
            "<system>be kind$|<user ann>hi😀$|<user b_b>a $ b$|<user ann>ok$|<assistant>$|",
            ["$"],
        ),
    }
    assert_no_python_udfs(result, capsys)


def test_handles_nulls_ties_and_duplicates(table):
    turns = [
        (None, None, "a", "last"),
        (None, 5, None, None),
        (2, 0, "system", "alone"),
    ]
    turns += [(3, 1, "a", "y"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    result = render_perspectives(table(TURNS_SCHEMA, turns), SHORT_TEMPLATE)
    assert collect_sorted_rows(result, "conv_id", "perspective", "text") == [
        (None, "a", "<user unknown>$|<assistant>last$|"),
        (None, "unknown", "<assistant>$|<user a>last$|"),
        (2, None, "<system>alone$|"),
        (3, "a", "<assistant>x$|<assistant>x$|<assistant>y$|"),
    ]
    assert render_perspectives(table(TURNS_SCHEMA, [])).count() == 0


def test_splits_long_conversation_into_segments(table, like_a_cluster):
    texts = ["x" * 100_000 if i == 31 else str(i) for i in range(500)]
    turns = table(
        TURNS_SCHEMA, [(1, 10 * i, "ab"[i % 2], text) for i, text in enumerate(texts)]
    )
    result = render_perspectives(
        turns, SHORT_TEMPLATE, segment_turns=20, segment_chars=1000
    )
    rows = result.orderBy("segment").toArrow().to_pylist()
    assert max(len(row["messages"]) for row in rows) == 20
    for first_turn, speaker in enumerate("ab"):
        speaker_texts = [
            text
            for row in rows
            if row["perspective"] == speaker
            for text in loss_mask_texts(row)
        ]
        assert speaker_texts == [f"{text}$" for text in texts[first_turn::2]]


def test_splits_only_conversations_over_turn_limit(table):
    turns = [(size, turn, "a", str(turn)) for size in (3, 4, 5) for turn in range(size)]
    turns += [(None, None, "a", "same")] * 6
    result = render_perspectives(
        table(TURNS_SCHEMA, turns[::-1]), SHORT_TEMPLATE, segment_turns=4
    )
    rows = result.toArrow().to_pylist()
    assert {
        (row["conv_id"], row["segment"]): "".join(loss_mask_texts(row)) for row in rows
    } == {
        (3, 0): "0$1$2$",
        (4, 0): "0$1$2$3$",
        (5, 0): "0$1$2$3$",
        (5, 1): "4$",
        (None, 0): "same$" * 4,
        (None, 1): "same$" * 2,
    }


def test_sample_matches_brute_force(spark, test_data):
    data_dir = test_data / "sf0.01"
    conversations = defaultdict(list)
    for turn in (
        pq.read_table(data_dir / "conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    expected = {}
    for conv_id, turns in conversations.items():
        for perspective in {role for role, _ in turns} - {"system"}:
            headers = {"system": "system", perspective: "assistant"}
            expected[conv_id, perspective] = (
                "".join(
                    f"<|im_start|>{headers.get(role, 'user name=' + role)}\n{text}<|im_end|>\n"
                    for role, text in turns
                ),
                [f"{text}<|im_end|>" for role, text in turns if role == perspective],
            )
    rows = queries.chat_perspectives(spark, str(data_dir)).toArrow().to_pylist()
    assert len(rows) == len(expected)
    assert {
        (r["conv_id"], r["perspective"]): (r["text"], loss_mask_texts(r)) for r in rows
    } == expected
