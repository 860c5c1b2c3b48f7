"""The stored passages of the knowledge base and their refresh."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpusmill.operators.passages import PassageStore
from corpusmill.plans import clean, corpus


def by_document(rows) -> dict[int, list[tuple]]:
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.chunk_index)):
        found.setdefault(r.doc_id, []).append((r.chunk_index, r.n_tokens, r.text))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_rebuild(spark, data_root, tmp_path, scale):
    data_dir = str(data_root / scale)
    rows = corpus.refresh_knowledge_base(spark, data_dir, str(tmp_path)).collect()
    assert by_document(rows) == by_document(corpus.chunk_documents(spark, data_dir).collect())
    before = by_document(corpus.retrieval.chunk(corpus.merged_corpus(spark, data_dir, clean.DEFAULT_CUTOFF)).collect())
    now = by_document(rows)
    assert {r.doc_id: r.refreshed for r in rows} == {d: before.get(d) != now[d] for d in now}
    assert {r.refreshed for r in rows} == {True, False}

    files = set(Path(tmp_path).rglob("*.parquet"))
    run = corpus.refresh_passages(spark, data_dir, PassageStore(spark, str(tmp_path)), clean.DEFAULT_CUTOFF)
    assert set(Path(tmp_path).rglob("*.parquet")) == files
    assert PassageStore(spark, str(tmp_path)).passages(run).where("refreshed").isEmpty()


def test_documents_change_leave_and_return(spark, tmp_path):
    store = PassageStore(spark, str(tmp_path), size=2)
    load = lambda *rows: store.refresh(spark.createDataFrame(rows, "doc_id long, text string"))
    assert store.passages().isEmpty()
    load((1, "a b c"), (2, "d"), (3, None), (4, "x y z"))
    run = load((1, "A  b, c"), (3, "e"), (4, "x"))
    assert sorted(map(tuple, store.passages(run).collect())) == [
        (1, 0, 2, "a b", False), (1, 1, 1, "c", False), (3, 0, 1, "e", True), (4, 0, 1, "x", True),
    ]
    run = load((2, "d"), (4, "x"))
    assert sorted(map(tuple, store.passages(run).collect())) == [(2, 0, 1, "d", True), (4, 0, 1, "x", False)]
