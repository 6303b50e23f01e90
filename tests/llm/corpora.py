"""Synthetic test documents and helpers for checking results."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_facts",
    "_number",
    "_part",
    "count",
    "start",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_documents() -> list[dict]:
    """Return documents with null, blank, long and duplicate texts, unusual whitespace and mixed scripts."""
    rng = random.Random(1)
    passage = random_text(rng, 60)
    duplicate_text = random_text(rng, 90)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ONE",
        " one  two\n",
        "12 34 !?",
        "no break   em\x1cspace \x00 nul\u0085next",
        "日本語のテキスト" * 40,
        "é ́ İ ΟΔΟΣ 😀 it's <|endoftext|> x",
        "a" * 1000,
        "same line\n\n \nsame line\nsame line\r\n \n" * 9,
        "### <b> | & " * 30,
        duplicate_text,
        duplicate_text,
        duplicate_text + " and one more",
        f"{random_text(rng, 40)} é{passage}é {random_text(rng, 30)}",
        f"{random_text(rng, 25)} ©{passage}è",
        random_text(rng, 360_000),
        *(random_text(rng, rng.randint(5, 400)) for _ in range(30)),
    ]
    return [
        {
            "doc_id": 3 * index - 20,
            "text": text,
            "lang": [None, "aa", "aa", "aa"][index % 4],
            "source": [None, "web", "web", "Wiki", "web", "é", ""][index % 7],
            "n_chars": text and len(text) or None,
        }
        for index, text in enumerate(texts)
    ]


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*_COLLIDING_COLUMNS, *output_columns)}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    values = (
        df.select(*(f"`{name}`" for name in _COLLIDING_COLUMNS)).distinct().collect()
    )
    assert [set(row) for row in values] == [{"mine"}]


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search("Python|Pandas|InArrow|ArrowEval", capsys.readouterr().out)
