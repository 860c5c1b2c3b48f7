"""How many different posts and authors landed over any span of days, from stored sketches.

Distinct counts of single days don't add up, but their sketches do. Each landing
day keeps one HyperLogLog sketch for each tag and kind of post, so a count over
any span merges a few kilobytes a day and reads no post again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources import sinks
from corpusmill.sources.tables import read_table, work_folder

#: Registers of a sketch, as a power of two: a relative error of 1.04 / sqrt(2 ** 14), or 0.8 %.
SKETCH_SIZE = 14
BY = ["tag", "kind"]


def daily_sketches(spark: SparkSession, data_dir: str, since: str | None = None) -> DataFrame:
    """``(tag, kind, n_rows, posts, authors, day)`` for each day (UTC) from ``since`` on."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))

    def landed(table: str, kind: str, key: str) -> DataFrame:
        rows = read_table(spark, data_dir, table)
        if since is not None:  # a plain comparison, which the scan can use to skip row groups
            rows = rows.where(F.col("fetched_at") >= F.lit(f"{since}T00:00:00Z").cast("timestamp"))
        return rows.select("tag", F.lit(kind).alias("kind"), F.col(key).alias("post"), F.col("owner.user_id").alias("author"), day.alias("day"))

    posts = landed("questions", "question", "question_id").unionByName(landed("answers", "answer", "answer_id"))
    sketch = lambda c: F.hll_sketch_agg(c, SKETCH_SIZE)
    return posts.groupBy(*BY, "day").agg(F.count("*").alias("n_rows"), sketch("post").alias("posts"), sketch("author").alias("authors")).select(*BY, "n_rows", "posts", "authors", "day")


def update_sketches(spark: SparkSession, data_dir: str, path: str) -> None:
    """Add the days that landed since the last update. The last stored day may have been incomplete and is replaced."""
    since = spark.read.parquet(path).agg(F.max("day").cast("string")).first()[0] if sinks.path_exists(spark, path) else None
    sinks.overwrite_partitions(daily_sketches(spark, data_dir, since), path, ["day"])


def distinct_counts(sketches: DataFrame, *by: Column | str) -> DataFrame:
    """``n_rows`` and the estimated numbers of different ``posts`` and ``authors`` for each group of stored days."""
    merged = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
    return sketches.groupBy(*by).agg(F.sum("n_rows").alias("n_rows"), merged("posts"), merged("authors"))


def distinct_posts_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Different posts and authors for each tag, kind and landing month, merged from the stored days."""
    path = path or work_folder(spark, "landing-sketches")
    update_sketches(spark, data_dir, path)
    return distinct_counts(spark.read.parquet(path), *BY, F.date_format("day", "yyyy-MM").alias("month"))
