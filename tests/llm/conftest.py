"""Shared fixtures for the corpus operator tests."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from genotally.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_documents


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list], DataFrame]:
    """A factory for document DataFrames from dicts or strings; a string's index is its `doc_id`."""

    def build(rows: list) -> DataFrame:
        docs = [
            r if isinstance(r, dict) else {"doc_id": i, "text": r}
            for i, r in enumerate(rows)
        ]
        return table(DOCUMENTS_SCHEMA, docs)

    return build


@pytest.fixture(scope="session", params=["odd", "sample"])
def corpus(request, documents, test_data, tmp_path_factory) -> tuple[str, list[dict]]:
    """A corpus folder and its documents, parametrized over the edge-case and sample corpora."""
    folder = test_data / "sf0.01"
    if request.param == "odd":
        folder = tmp_path_factory.mktemp("odd corpus")
        documents(edge_case_documents()).write.parquet(f"{folder}/documents.parquet")
    return str(folder), pq.read_table(folder / "documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def token_ids() -> Callable[[str | None], list[int]]:
    """A reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
