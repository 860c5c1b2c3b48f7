"""Readers for the landed tables and the session's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema.

    A file whose columns do not match the schema fails the read instead of
    yielding nulls or an empty result.
    """
    path, schema = table_path(data_dir, name), schemas.TABLES[name]
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def landed_by(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Keep rows landed (``fetched_at``) at or before a cutoff, if given.

    The cutoff is an ISO timestamp with its zone, such as
    ``2025-03-01T00:00:00Z``, so the result does not depend on the session
    time zone.

    The filter is a plain comparison on a top-level column, so it reaches the
    Parquet scan as a pushed filter.
    """
    if cutoff is None:
        return df
    return df.where(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp"))


def landed_after(df: DataFrame, cutoff: str) -> DataFrame:
    return df.where(F.col("fetched_at") > F.lit(cutoff).cast("timestamp"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write before they can return a result (file sinks, catalog
    tables, stream checkpoints, lineage cuts) work below it, so every executor
    and a restarted driver see the same files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder every executor can reach")
        # A single-machine session has no other executors: a private folder will do.
        folder = tempfile.mkdtemp(prefix="corpusmill-")
        spark.conf.set("spark.checkpoint.dir", folder)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/corpusmill/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the first iteration.
    """
    shared_folder(spark)
    return df.checkpoint(eager=True)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table below the shared folder and read back.

    Cuts the lineage as ``cut_lineage`` does. It computes the rows once instead of
    twice and later reads take only the columns they need, but it does not keep the partitions.
    """
    folder = work_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
