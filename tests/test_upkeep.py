"""Stores that scheduled runs update and compact."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpusmill.operators import item_store
from corpusmill.operators.incremental import DocumentStore
from corpusmill.operators.item_store import ItemStore
from corpusmill.plans import clean, corpus, upkeep
from tests.compare import rows


def snapshot(*stores):
    return [rows(s.items().drop("refreshed").collect()) for s in stores]


def test_monthly_runs_and_compaction(spark, data_root, tmp_path):
    data_dir, root = str(data_root / "sf0.001"), str(tmp_path)
    got = {r.store: r for r in upkeep.compact_stores(spark, data_dir, root).collect()}
    documents, passages = upkeep.document_store(spark, root), upkeep.passage_store(spark, root)
    whole = [rows(clean.clean_all_tags(spark, data_dir).select(*documents.columns).collect()), rows(corpus.chunk_documents(spark, data_dir).collect())]
    assert snapshot(documents, passages) == whole
    for name, store, texts in (("documents", documents, slice(2, 5)), ("passages", passages, slice(3, 4))):
        values = snapshot(store)[0]
        files = [f for side in "ab" for f in (tmp_path / name / side / "rows").glob("*.parquet")]
        assert tuple(got[name])[1:] == (len(values), len(values), sum(len(t or "") for v in values for t in v[texts]), sum(f.stat().st_size for f in files), len(files))
        assert len(files) <= 2

    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert not documents.compact() and not passages.compact()
    upkeep.run_update(spark, data_dir, root)
    assert {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")} == before


@pytest.fixture
def store(spark, tmp_path):
    return ItemStore(spark, str(tmp_path / "store"), "id long", "value string")


def load(store, *values, **more):
    frame = store.spark.createDataFrame([(i, v, v) for i, v in values], "id long, value string, digest string")
    return store.refresh(frame, **more)


def test_runs_go_on_after_compaction(store):
    load(store, (1, "a"), (2, "b"), (3, "c"), until="2025-01")
    load(store, (1, "a"), (2, "x"), until="2025-02")
    assert store.size()[0] == 5
    for _ in range(2):
        assert store.compact() and not store.compact()
        assert store.until() == "2025-02" and store.size()[0] == 2
        assert snapshot(store) == [[(1, "a"), (2, "x")]]
        run = load(store, (2, "y"), (4, "d"), scope=store.spark.createDataFrame([(2,), (4,)], "id long"))
        assert rows(store.items(run).collect()) == [(1, "a", False), (2, "y", True), (4, "d", True)]
        load(store, (1, "a"), (2, "x"))


@pytest.mark.parametrize("dies_at", ["rows", "runs"])
def test_runs_that_stop_halfway(store, monkeypatch, dies_at):
    load(store, (1, "a"), (2, "b"))
    load(store, (1, "z"), (2, "b"))
    enter = store._enter

    def die(*args):
        if dies_at == "runs":
            enter(*args)
        raise KeyboardInterrupt

    for job in (lambda: load(store, (1, "z"), (3, "c")), store.compact):
        now = snapshot(store)
        with monkeypatch.context() as m:
            m.setattr(store, "_enter", die)
            with pytest.raises(KeyboardInterrupt):
                job()
        if dies_at == "rows":
            assert snapshot(store) == now
        job()
        assert snapshot(store) == [[(1, "z"), (3, "c")]]
    assert store.size()[0] == 2


def test_a_replayed_batch_is_stored_once(spark, sf, tmp_path):
    tables = [spark.read.parquet(f"{sf}/{name}.parquet") for name in ("questions", "answers")]
    store = DocumentStore(spark, str(tmp_path))
    store.apply(*tables, batch="7")
    kept = lambda: [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("questions", "answers", "documents")]
    before = kept()
    store.apply(*tables, batch="7")
    assert kept() == before


def test_first_run_writes_each_item_once(spark, tmp_path, monkeypatch):
    store = ItemStore(spark, str(tmp_path), "id long", "text string")
    monkeypatch.setattr("corpusmill.operators.item_store.stored", lambda *args: pytest.fail("items are written before they reach the store"))
    run = store.refresh(spark.createDataFrame([(1, "a", "x"), (2, None, "y")], "id long, text string, digest string"), until="2025-01-31")
    assert rows(store.items(run).collect()) == [(1, "a", True), (2, None, True)] and store.until() == "2025-01-31"


def test_compaction_moves_texts_once(store):
    load(store, (1, "a"), (2, "b"), (3, "c"))
    load(store, (1, "a"), (2, "x"))
    current = store._current("a", 2)
    assert rows(current.select("id", "value").collect()) == [(1, "a"), (2, "x")]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan.replace("BroadcastHashJoin", "")


def test_unchanged_texts_are_told_by_their_digests(store, monkeypatch):
    """The texts of items meet the stored ones by key and digest alone."""
    load(store, (1, "a"), (2, "b"), (3, "c"))
    kept = {}
    keep = item_store.stored
    monkeypatch.setattr(item_store, "stored", lambda spark, df, name: kept.setdefault(name, keep(spark, df, name)))
    run = load(store, (1, "a"), (2, "x"), (4, "d"))
    assert "value" not in kept["compared-items"].columns
    assert rows(store.items(run).collect()) == [(1, "a", False), (2, "x", True), (4, "d", True)]
    monkeypatch.setattr(item_store, "BROADCAST_KEYS", 0)
    kept.clear()
    run = load(store, (1, "a"), (2, "y"))
    assert rows(store.items(run).collect()) == [(1, "a", False), (2, "y", True)]
