"""The stages take effect, one after another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, sf):
    docs = given = spark.read.parquet(f"{sf}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf).cache()
        assert docs.columns == given.columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    assert counts[4] != counts[3]
    packed = corpus_pipeline.run(spark, sf)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert used.agg(F.max("n")).first()[0] <= 4096
    assert packed.where("piece = 0").count() == counts[4]
    assert packed.join(given, "doc_id", "left_anti").count() == 0
