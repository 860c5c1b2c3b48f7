"""Document sinks: JSON lines, one file per document, partitioned datasets and tables.

Every sink that replaces data first materializes its input in a staging folder
beside the target. A static overwrite clears the target before the job runs,
so bad input discovered mid-job must never be able to destroy good output:
the staging write fails first and the target stays as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import schemas
from corpusmill.sources import paths


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging only)."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the Parquet files directly in a folder."""
    fs, jpath = _hadoop_fs(spark, path)
    sizes = [s.getLen() for s in fs.listStatus(jpath) if s.getPath().getName().endswith(".parquet")] if fs.exists(jpath) else []
    return len(sizes), sum(sizes)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet, in place of what an earlier try left there, and return the stored copy.

    Later steps read the stored rows instead of recomputing the plan, and the
    copy does not change when the inputs it came from are rewritten.
    """
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def staged(spark: SparkSession, df: DataFrame, near: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder next to ``near`` and read it back."""
    folder = f"{near.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder), folder


def write_documents(spark: SparkSession, docs: DataFrame, root: str, user: str, tag: str) -> str:
    """Replace one tag's documents with one JSON line per document.

    Writes ``cleaned/{user}/{tag}``; other tags are untouched, an empty input
    clears the tag, and null fields are written as JSON null.
    """
    target = paths.cleaned_path(root, user, tag)
    ready, folder = staged(spark, docs, target)
    ready.write.mode("overwrite").option("ignoreNullFields", "false").json(target)
    remove_own_folder(spark, folder)
    return target


#: Files that one task writes when every document has its own.
TASK_FILES = 1_000


def write_document_files(spark: SparkSession, docs: DataFrame, root: str, user: str, tag: str) -> str:
    """Replace one tag's documents with one JSON file per document.

    ``maxRecordsPerFile=1`` makes every file hold exactly one object; Spark
    picks the file names. Prefer :func:`write_documents` at scale: many tiny
    files are slow to write and to list.
    """
    target = paths.cleaned_path(root, user, tag)
    ready, folder = staged(spark, docs, target)
    # A small table would be one task, which creates all files one after the other.
    tasks = max(1, -(-ready.count() // TASK_FILES))
    (
        ready.repartition(tasks)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        # Each task moves its own files into place; else the driver moves them all, one by one.
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .option("ignoreNullFields", "false")
        .json(target)
    )
    remove_own_folder(spark, folder)
    return target


def gathered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of small partitions in one task each, and those of large ones spread over several.

    Without it every task writes a small file into every partition.
    """
    return df.hint("rebalance", *by)


#: Folders that are written at the same time.
FOLDERS_AT_ONCE = 8


def write_owned_documents(spark: SparkSession, docs: DataFrame, root: str, owners: Sequence[tuple[str, str]]) -> list[str]:
    """Replace the documents of several users and tags, one JSON line per document.

    ``docs`` also holds ``user_name`` and ``tag``. Every name is checked before
    anything is written; then each (user, tag) of ``owners`` gets its folder
    ``cleaned/{user}/{tag}``, an empty one if it has no documents. Other folders
    are untouched.
    """
    targets = [paths.cleaned_path(root, *owner) for owner in owners]
    folder = f"{root.rstrip('/')}/cleaned/_staging-{uuid.uuid4().hex[:12]}"
    by = ["user_name", "tag"]
    gathered(docs, by).write.mode("errorifexists").partitionBy(*by).parquet(folder)
    ready = spark.read.schema(docs.schema).parquet(folder)

    def write(owner: tuple[str, str], target: str) -> None:
        one = ready.where((F.col("user_name") == owner[0]) & (F.col("tag") == owner[1])).drop(*by)
        one.write.mode("overwrite").option("ignoreNullFields", "false").json(target)

    with ThreadPoolExecutor(FOLDERS_AT_ONCE) as pool:
        list(pool.map(write, owners, targets))
    remove_own_folder(spark, folder)
    return targets


def read_owned_documents(spark: SparkSession, root: str, owners: Sequence[tuple[str, str]]) -> DataFrame:
    """The stored documents of several users and tags, with ``user_name`` and ``tag``, in one scan."""
    if not owners:
        return spark.createDataFrame([], schemas.DOCUMENT).select(F.lit("").alias("user_name"), F.lit("").alias("tag"), "*")
    stored = spark.read.schema(schemas.DOCUMENT).json([paths.cleaned_path(root, *owner) for owner in owners])
    folders = F.split("_metadata.file_path", "/")
    # File paths are escaped as in URLs, but a plus sign in them is no space.
    name = lambda place: F.url_decode(F.replace(F.element_at(folders, place), F.lit("+"), F.lit("%2B")))
    return stored.select(name(-3).alias("user_name"), name(-2).alias("tag"), *schemas.DOCUMENT.names)


def write_tag_documents(spark: SparkSession, docs: DataFrame, root: str, user: str, tags: Sequence[str]) -> list[str]:
    """Replace one user's documents of several tags; ``docs`` also holds ``tag``."""
    return write_owned_documents(spark, docs.withColumn("user_name", F.lit(user)), root, [(user, tag) for tag in tags])


def read_tag_documents(spark: SparkSession, root: str, user: str, tags: Sequence[str]) -> DataFrame:
    """The stored documents of several of a user's tags, with their tag."""
    return read_owned_documents(spark, root, [(user, tag) for tag in tags]).drop("user_name")


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (
        gathered(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str, by: Sequence[str]) -> None:
    """Expose ``df`` as catalog table ``name`` partitioned by ``by``.

    The first run creates an external table at ``path``. Later runs replace
    only the partitions present in ``df`` through ``insertInto``; a
    ``saveAsTable`` overwrite would drop every other partition.
    """
    if not spark.catalog.tableExists(name):
        gathered(df, by).write.partitionBy(*by).format("parquet").option("path", path).saveAsTable(name)
        return
    columns = [c for c in spark.table(name).columns]
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        gathered(df.select(*columns), by).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
