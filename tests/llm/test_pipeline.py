"""End-to-end tests of the five pipeline stages on synthetic documents with known cases."""

from collections import Counter

import numpy as np

import corpus_pipeline
from genotally.llm.workspace import store
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import edge_case_documents, random_text, with_colliding_columns


def test_each_stage_processes_previous_stage_output(spark, documents, token_ids, rng):
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    texts = [random_text(rng, 100) for _ in range(30)]
    texts += [None, "12 34", original, original, original + " more"]
    texts += [f"abc dé {passage}", f"{passage}, {random_text(rng, 200)}"]
    rows = [
        {"doc_id": i, "text": text, "lang": "aa" if i else None, "source": "xyz"[i % 3]}
        for i, text in enumerate(texts)
    ]
    results = [
        with_colliding_columns(documents(rows), "score", "kept", "size", "removed")
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(store(stage(spark, results[-1], "")))
    assert all(result.schema == documents([]).schema for result in results[1:-1])
    filtered, deduplicated, repeats_removed, mixed = (
        collect_sorted_rows(result, "doc_id", "text") for result in results[1:-1]
    )
    assert filtered == [(i, text) for i, text in enumerate(texts) if i not in (30, 31)]
    assert deduplicated == [(i, text) for i, text in filtered if i not in (33, 34)]
    assert repeats_removed == [
        (i, text.replace(passage, "")) for i, text in deduplicated
    ]
    assert set(mixed) <= set(repeats_removed) and {
        Counter(mixed)[row] for row in repeats_removed
    } == {0, 1, 2}
    packed = collect_sorted_rows(results[-1], "doc_id", "token_ids")
    assert [(i, np.frombuffer(ids, "<u4").tolist()) for i, ids in packed] == [
        (i, [*token_ids(text), 0]) for i, text in mixed
    ]


def test_pipeline_handles_edge_case_rows(spark, documents, tmp_path):
    rows = edge_case_documents()
    documents(rows + rows[-3:] + [{}]).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    doc_ids = {doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")}
    assert doc_ids and doc_ids < {row["doc_id"] for row in rows if row["text"]}


def test_pipeline_handles_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
