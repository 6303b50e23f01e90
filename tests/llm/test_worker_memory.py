"""Tests that workers release memory when a task finishes."""

import pyarrow as pa

from genotally.llm.language import _count_words
from genotally.runtime import memory


def test_count_words_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    batch = pa.record_batch({"lang": ["en"], "text": ["to be or not to be"]})
    for counts in _count_words(iter([batch, batch])):
        events.append(counts.num_rows)
    assert events == [4, 4, "released"]
