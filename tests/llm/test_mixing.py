"""Repetitions follow the target weights."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpusmill.llm.mixing import mix_sources
from tests.llm.rows import documents


def test_shares_and_counts(spark):
    texts = [f"text number {i:06d}" for i in range(12_000)]
    docs = documents(spark, texts, sources=("a", "a", "a", "a", "a", "a", "a", "a", "b", "b", "b", None))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double").where("source <=> null or source <> 'absent'")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    shares = Counter(r.source for r in rows)
    for source, share in (("a", 0.25), ("b", 0.25), (None, 0.5)):
        assert abs(shares[source] / 12_000 - share) < 0.03
    # Source a has rate 3/8: a Poisson number of repetitions, nothing and twice included.
    times = Counter(Counter(r.doc_id for r in rows if r.source == "a").values())
    n = 8_000
    assert abs(times[1] / n - 0.375 * 0.6873) < 0.02 and abs(times[2] / n - 0.375**2 / 2 * 0.6873) < 0.02
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(5), weights).collect(), key=str)
    ids = [r.doc_id for r in rows]
    assert abs(sum(ids[: len(ids) // 2]) / sum(ids) - 0.5) < 0.05  # spread over the whole order


def test_high_rates_and_odd_rows(spark):
    docs = documents(spark, ["x" * 99_000, *["y"] * 50], sources=("big", *["small"] * 50))
    weights = spark.createDataFrame([("small", 1.0)], "source string, weight double")
    counts = {r.doc_id: r["count"] for r in mix_sources(docs, weights).groupBy("doc_id").count().collect()}
    assert 0 not in counts and abs(sum(counts.values()) - 99_101 / 2) < 1_500
    assert set(mix_sources(documents(spark)).select("doc_id").distinct().toPandas().doc_id) <= set(range(14))
    assert mix_sources(documents(spark, [])).count() == 0
    clashing = documents(spark).withColumn("row", F.lit(1)).withColumn("n", F.lit(2)).withColumn("copy", F.lit(3))
    assert mix_sources(clashing).columns == clashing.columns
