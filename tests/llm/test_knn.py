"""The Voronoi join against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.llm import knn

VECTORS = "vec_id long, embedding array<float>, label int"


def expected(rows, every, k):
    x = {r.vec_id: np.floor(np.array(r.embedding, np.float32).astype(float) * 256) for r in rows if r.embedding and all(v is not None and math.isfinite(v) for v in r.embedding)}
    for q in x:
        if q % every == 0:
            best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:k]
            yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(best))


def check(spark, table, every=50):
    got = knn.top_k(spark, knn.scaled_vectors(table), F.col("vec_id") % every == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected(table.collect(), every, 5))


def test_given_vectors(spark, sf):
    check(spark, spark.read.parquet(f"{sf}/embeddings.parquet"))


@pytest.mark.parametrize("small_tasks", [False, True])
def test_ties_copies_and_odd_vectors(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(knn, "GROUP_QUERIES", 3)
        monkeypatch.setattr(knn, "CHUNK_VECTORS", 40)
    rng = np.random.default_rng(2)
    themes = rng.normal(0, 3, (6, 4))
    rows = [(i, [float(v) for v in themes[i % 6] + rng.normal(0, 0.1, 4)], 0) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0], 0) for i in range(300, 400)]
    rows += [(400, None, 0), (401, [1.0, None, 1.0, 1.0], 0), (402, [math.nan, 1.0, 1.0, 1.0], 0), (403, [math.inf, 1.0, 1.0, 1.0], 0), (404, [], 0), (410, [0.0] * 4, 0)]
    check(spark, spark.createDataFrame(rows, VECTORS), every=10)


def test_few_vectors(spark):
    check(spark, spark.createDataFrame([(0, [1.0, -1.0], 0), (50, [0.5, 0.0], 1), (3, [-0.001, 0.0], 1)], VECTORS))
    check(spark, spark.createDataFrame([(0, [1.0], 0)], VECTORS))
    check(spark, spark.createDataFrame([], VECTORS))


def test_repeated_rows(spark):
    """Each repeated row is a candidate, and copies of a query don't crowd out its neighbours."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(0, 2, 3)], 0) for i in range(120)]
    rows += [r for r in rows if r[0] % 10 == 0 for _ in range(8)] + rows[:7]
    got = knn.top_k(spark, knn.scaled_vectors(spark.createDataFrame(rows, VECTORS)), F.col("vec_id") % 10 == 0).collect()
    x = [(i, np.floor(np.array(v) * 256)) for i, v, _ in rows]
    for q, own in {i: v for i, v in x if i % 10 == 0}.items():
        best = sorted((-int(own @ v), i) for i, v in x if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
