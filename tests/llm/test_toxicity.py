"""The network's gradients, and its accuracy on texts it never saw."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpusmill.llm import recurrent, toxicity
from tests.llm.rows import documents


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in recurrent.new_parameters(np.zeros(5), 1).items()}
    codes, begins = recurrent.char_codes(["ab", "word", "x", ""])
    known, windows, target = np.array([1, 2, 0, 0]), rng.integers(0, 4, (3, 5)), np.array([1.0, 0, 1])
    there = np.arange(5) < np.array([[3], [5], [5]])
    g, _ = recurrent.gradients(p, known, codes, begins, windows, there, target)
    for name, values in p.items():
        at = {"words": (1, 0), "chars": (codes[1], 2)}.get(name) or tuple(rng.integers(0, s) for s in values.shape)
        losses = []
        for step in (1e-2, -2e-2):
            values[at] += step
            losses.append(recurrent.gradients(p, known, codes, begins, windows, there, target)[1])
        values[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - g[name][at]) < 1e-4, name


def test_held_out_accuracy(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score_documents(docs, toxicity.learn(docs, labels)).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = scored[scored.toxic == 1], scored[scored.toxic == 0]
    assert len(toxic) > 20 and toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.03


def test_odd_documents(spark):
    docs = documents(spark)
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    rows = toxicity.score_documents(docs, toxicity.learn(docs, labels)).collect()
    assert {r.score for r in rows} == {0.0} and len(rows) == 14  # one label only: nothing to learn
    words = [f"w{i} {'awful' if i % 2 else 'lovely'} w{i + 1}" for i in range(60)]
    model = toxicity.fit_network(words, np.arange(60) % 2, epochs=2)
    rows = {r.doc_id: r for r in toxicity.score_documents(documents(spark, [None, "", "?!", "awful " * 9, "x" * 99_999, "lovely " * 50_000]), model).collect()}
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[0].score == rows[1].score == 0 and rows[3].score > rows[5].score
    assert toxicity.score_documents(documents(spark, []), model).count() == 0
