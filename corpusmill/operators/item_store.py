"""A stored table that scheduled runs keep current by writing only what changed.

An item is one or more rows with the same key. A run appends the rows of new and
changed items, and an empty row for those that are gone, then enters itself in a
list of finished runs. Readers take each item's rows from the newest run in that
list, so a run that stopped halfway left nothing that they see and is simply
repeated.

``compact`` keeps such a store small. There are two sides, ``a`` and ``b``. The
current items are written to the idle side, which takes over once its own list of
runs is there; then the old side is overwritten with nothing. No reader may be at
work on the old side by then.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.sources import sinks
from corpusmill.sources.tables import stored

RUNS = "number long, run string, until string"
SIDES = ("a", "b")
#: Size of the files that compaction writes.
FILE_BYTES = 64_000_000
#: Keys of unchanged items that may be sent to every executor.
BROADCAST_KEYS = 1_000_000


class ItemStore:
    """Items below ``root`` with the columns ``key`` and ``content``, both written as in a schema."""

    def __init__(self, spark: SparkSession, root: str, key: str, content: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"{key}, {content}, digest string, run string"
        names = spark.createDataFrame([], f"{key}, {content}").columns
        self.key = spark.createDataFrame([], key).columns
        self.columns = names

    def _table(self, side: str, name: str) -> DataFrame:
        path, schema = f"{self.root}/{side}/{name}", RUNS if name == "runs" else self.schema
        return self.spark.read.schema(schema).parquet(path) if sinks.path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _last(self) -> tuple[str, int, str | None]:
        """The side in use, its last run's number, and up to when landed rows are in the store."""
        last = {side: self._table(side, "runs").agg(F.max("number"), F.max("until")).first() for side in SIDES}
        side = max(SIDES, key=lambda s: last[s][0] or 0) if any(r[0] for r in last.values()) else SIDES[0]
        return side, last[side][0] or 0, last[side][1]

    def until(self) -> str | None:
        return self._last()[2]

    def _newest(self, side: str) -> DataFrame:
        """Key, run and digest of the newest version of each item, gone ones left out."""
        rows = self._table(side, "rows").select(*self.key, "digest", "run").join(self._table(side, "runs"), "run")
        newest = rows.groupBy(*self.key).agg(F.max(F.struct("number", "run", "digest")).alias("newest")).select(*self.key, "newest.run", "newest.digest")
        return newest.where("digest is not null")

    def _current(self, side: str, tasks: int) -> DataFrame:
        """The rows of the newest version of each item, sorted by key in ``tasks`` partitions. Texts move once."""
        rows = self._table(side, "rows").join(F.broadcast(self._table(side, "runs").select("run", "number")), "run").dropna(subset=self.key)
        version = F.struct("number", "run")
        newest = F.max(version).over(Window.partitionBy(*self.key))
        dealt = rows.repartition(tasks, *self.key).withColumn("newest", newest)
        return dealt.where((version == F.col("newest")) & F.col("digest").isNotNull()).drop("number", "newest")

    def items(self, run: str | None = None) -> DataFrame:
        """The current rows, and whether ``run`` wrote them (``refreshed``)."""
        side = self._last()[0]
        rows, runs = self._table(side, "rows"), self._table(side, "runs").select("run").limit(2).collect()
        if len(runs) == 1:  # no item has an older version
            rows = rows.where((F.col("run") == runs[0].run) & F.col("digest").isNotNull())
        else:
            rows = rows.join(self._newest(side).select(*self.key, "run"), [*self.key, "run"])
        return rows.select(*self.columns, F.col("run").eqNullSafe(F.lit(run)).alias("refreshed"))

    def refresh(self, current: DataFrame, scope: DataFrame | None = None, rows: Callable[[DataFrame], DataFrame] = lambda changed: changed, until: str | None = None, is_stored: bool = False) -> str:
        """Bring the store up to date with ``current(key, digest, ...)``; returns the name of this run.

        An item changed if its digest did; ``rows`` turns changed items into the
        rows to store. With ``scope``, which has some of the key's columns,
        ``current`` holds the items of that scope alone and the others stay.
        Nothing is written when nothing changed. Rows that are not stored yet
        (``is_stored``) are stored first, as they are read twice: keys and digests tell
        what changed, so that the texts need not be shuffled for it.
        """
        run = uuid.uuid4().hex
        side, number, _ = self._last()
        if not number:  # all items are new: their rows go to the store without a comparison
            self._write(side, rows(current).select(*self.columns, "digest"), run)
            if not self._table(side, "rows").where(F.col("run") == run).isEmpty():
                self._enter(side, 1, run, until, "append")
            return run
        before = self._newest(side).select(*self.key, F.col("digest").alias("before"))
        if scope is not None:
            before = before.join(scope, scope.columns, "left_semi")
        if not is_stored:
            current = stored(self.spark, current, "current-items")
        both = stored(self.spark, current.select(*self.key, "digest").join(before, self.key, "full_outer"), "compared-items")
        is_same = F.col("digest").eqNullSafe(F.col("before"))
        if not both.where(~is_same).isEmpty():
            same = both.where(is_same).select(*self.key)
            changed = current.join(F.broadcast(same) if same.count() <= BROADCAST_KEYS else same, self.key, "left_anti")
            gone = both.where("digest is null").select(*self.key, "digest")
            new = rows(changed).select(*self.columns, "digest").unionByName(gone, allowMissingColumns=True)
            self._write(side, new, run)
            self._enter(side, number + 1, run, until, "append")
        return run

    def _write(self, side: str, rows: DataFrame, run: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("append").option("compression", "zstd").parquet(f"{self.root}/{side}/rows")

    def _enter(self, side: str, number: int, run: str, until: str | None, mode: str) -> None:
        self.spark.createDataFrame([(number, run, until)], RUNS).coalesce(1).write.mode(mode).parquet(f"{self.root}/{side}/runs")

    def compact(self) -> bool:
        """Keep only current rows, in few files; returns whether there was anything to do."""
        side, number, until = self._last()
        idle = SIDES[1 - SIDES.index(side)]
        rows = self._table(side, "rows")
        written, n_runs = rows.count(), self._table(side, "runs").count()
        kept = self.items().count()
        if n_runs > 1 or written > kept:
            share = kept / written
            files = max(1, int(sinks.data_files(self.spark, f"{self.root}/{side}/rows")[1] * share) // FILE_BYTES)
            run = uuid.uuid4().hex
            current = self._current(side, files).withColumn("run", F.lit(run)).sortWithinPartitions(*self.key)
            current.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.root}/{idle}/rows")
            self._enter(idle, number + 1, run, until, "overwrite")
            side, idle = idle, side
        elif self._table(idle, "rows").isEmpty():
            return False
        for name, schema in (("runs", RUNS), ("rows", self.schema)):
            self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{idle}/{name}")
        return True

    def size(self) -> tuple[int, int, int]:
        """Rows in all data files, superseded ones included, their bytes, and the number of files."""
        found = [sinks.data_files(self.spark, f"{self.root}/{side}/rows") for side in SIDES]
        n_rows = sum(self._table(side, "rows").count() for side in SIDES)
        return n_rows, sum(n for _, n in found), sum(n for n, _ in found)
