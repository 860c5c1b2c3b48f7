"""The append-only raw zone of stored API responses.

Pages are stored untouched under ``input/`` as Parquet, partitioned by
``user_name``, ``tag`` and ``kind``: a folder per user, per tag, per kind.
Spark escapes characters such as ``#`` in partition folder names and decodes
them on read, so tags like ``c#``, ``c++`` and ``.net`` survive the round trip
exactly, and a read for one user or tag prunes every other folder. Payloads are
a plain string column, so they come back byte for byte.

Writes only ever append; a page stored twice by a retried fetch is kept twice
and collapsed later by the revision pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.sources import paths, sinks

PARTITIONS = ["user_name", "tag", "kind"]
STORED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

_SAFE_USER = r"\A[A-Za-z0-9_][A-Za-z0-9_.\-]*\z"
_SAFE_TAG = r"\A[a-z0-9.#+\-]*[a-z0-9][a-z0-9.#+\-]*\z"


def unsafe_rows(pages: DataFrame) -> DataFrame:
    """Rows whose user, tag or kind cannot be a path segment."""
    bad = (
        ~F.coalesce(F.col("user_name").rlike(_SAFE_USER), F.lit(False))
        | F.col("user_name").contains("..")
        | ~F.coalesce(F.col("tag").rlike(_SAFE_TAG), F.lit(False))
        | F.col("tag").contains("..")
        | ~F.coalesce(F.col("kind").isin(*paths.KINDS), F.lit(False))
    )
    return pages.where(bad)


def store_pages(pages: DataFrame, root: str) -> str:
    """Append pages to the raw zone under ``root``; unsafe names fail before any write."""
    offending = unsafe_rows(pages).select("user_name", "tag", "kind").limit(5).collect()
    if offending:
        raise paths.UnsafePathSegment(f"refusing to store pages under unsafe names: {offending}")
    target = paths.raw_zone_path(root)
    rows = sinks.gathered(pages.select(*STORED.names), PARTITIONS)
    rows.write.mode("append").partitionBy(*PARTITIONS).parquet(target)
    return target


def read_pages(spark: SparkSession, root: str, user: str | None = None, tag: str | None = None) -> DataFrame:
    """Stored pages, optionally of one user and tag (pruned to their folders)."""
    pages = spark.read.schema(STORED).parquet(paths.raw_zone_path(root))
    if user is not None:
        pages = pages.where(F.col("user_name") == paths.check_user(user))
    if tag is not None:
        pages = pages.where(F.col("tag") == paths.check_tag(tag))
    return pages
