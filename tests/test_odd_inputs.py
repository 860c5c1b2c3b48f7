"""Unsafe names, odd items, missing columns and tables stored as folders."""

from __future__ import annotations

import json

import pytest

from corpusmill.functions import text
from corpusmill.operators.graph import pagerank
from corpusmill.sources.tables import read_table
from pyspark.sql import functions as F


def test_a_missing_column_is_an_error(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/questions.parquet").withColumnRenamed("question_id", "qid").write.parquet(str(tmp_path / "questions.parquet"))
    with pytest.raises(ValueError, match="question_id"):
        read_table(spark, str(tmp_path), "questions")


def test_links_with_too_many_digits(spark):
    df = spark.createDataFrame([("https://stackoverflow.com/questions/" + "9" * 20,)], "u string")
    assert df.select(text.linked_question_id(F.col("u"))).first()[0] is None


def test_no_links_no_ranks(spark):
    assert pagerank(spark, spark.createDataFrame([], "src long, dst long")).count() == 0
