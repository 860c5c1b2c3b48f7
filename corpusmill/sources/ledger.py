"""What was asked of the API, for whom, and how far each request got.

The ledger makes a fetch resumable. Below its root lie

``requests/owners``
    the users and tags that asked for a request, which is fetched once for all of them;
``requests/state``
    a row for each step of a request: pages stored, tries that failed, and the page to go on with;
``requests/steps``
    the responses of the step under way;
``input``
    the raw zone, where each owner gets the pages.

A step fetches a limited number of pages of every open request and commits them
by writing its responses. Pages, the requests that follow from them and the new
state are stored after that. A run that stops anywhere in between is finished from
the stored responses, so no stored page is fetched again and no request is forgotten.
A run that stops while it fetches loses that step alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources import api, raw_zone, sinks
from corpusmill.sources.tables import cut_lineage

REQUEST = ["kind", "request_key"]
OWNERS = "kind string, request_key string, user_name string, tag string"
STATE = "kind string, request_key string, step long, pages int, failed_tries int, failed_next int, next_page int"

#: Pages that one step fetches of each request at most.
PAGES_PER_STEP = 500

#: Takes open requests and the pages to fetch of each at most; returns rows of ``api.PAGE_SCHEMA``.
Fetch = Callable[[DataFrame, int], DataFrame]


def with_page_ids(pages: DataFrame) -> DataFrame:
    """Stored pages get an id from a hash of what identifies the response."""
    return pages.withColumn("page_id", F.xxhash64("user_name", "tag", "kind", "request_key", "page", "fetched_at", "payload"))


class RequestLedger:
    """Requests below ``root``. ``follow_up`` derives further requests from new pages and the owners of all requests so far."""

    def __init__(self, spark: SparkSession, root: str, follow_up: Callable[[DataFrame, DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.follow_up = follow_up

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/requests/{name}"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/requests/{name}")

    def owners(self) -> DataFrame:
        """``(kind, request_key, user_name, tag)``, each once."""
        return self._read("owners", OWNERS).distinct()

    def state(self) -> DataFrame:
        """One row per request: ``pages`` stored, ``failed_tries`` in all and on the next page (``failed_next``), and ``next_page``, null when finished."""
        newest = F.max(F.struct("step", "pages", "failed_tries", "failed_next", "next_page")).alias("newest")
        return self._read("state", STATE).groupBy(*REQUEST).agg(newest).select(*REQUEST, "newest.*")

    def unfinished(self) -> DataFrame:
        """Requests to go on with, for each owner."""
        return self.state().where("next_page is not null").join(self.owners(), REQUEST).select("user_name", "tag", *REQUEST, "next_page", "failed_tries")

    def add(self, requests: DataFrame) -> None:
        """Enter ``requests(user_name, tag, kind, request_key)``. Known ones stay as they are.

        Somebody who asks for what was fetched before gets the stored pages.
        """
        new = requests.select("user_name", "tag", *REQUEST).distinct().join(self.owners(), ["user_name", "tag", *REQUEST], "left_anti")
        new = cut_lineage(self.spark, new)
        if new.isEmpty():
            return
        known = self.state()
        late = cut_lineage(self.spark, new.join(known.where("pages > 0"), REQUEST, "left_semi"))
        if not late.isEmpty():
            self._land(self.pages().drop("user_name", "tag").join(late, REQUEST), again=True)
        fresh = new.select(*REQUEST).distinct().join(known, REQUEST, "left_anti")
        self._append("state", fresh.selectExpr(*REQUEST, "0L step", "0 pages", "0 failed_tries", "0 failed_next", "1 next_page"))
        self._append("owners", new.select(*REQUEST, "user_name", "tag"))

    def pages(self) -> DataFrame:
        """Every stored page of the ledger's requests once, however many asked for it."""
        first = self.owners().groupBy(*REQUEST).agg(F.min(F.struct("user_name", "tag")).alias("first")).select(*REQUEST, "first.*")
        return raw_zone.read_pages(self.spark, self.root).join(first, [*REQUEST, "user_name", "tag"])

    def _land(self, pages: DataFrame, again: bool) -> None:
        """Store pages in the raw zone; with ``again``, only those that are not there yet."""
        pages = with_page_ids(pages)
        if again and sinks.path_exists(self.spark, f"{self.root}/input"):
            pages = cut_lineage(self.spark, pages.join(raw_zone.read_pages(self.spark, self.root).select("page_id"), "page_id", "left_anti"))
        raw_zone.store_pages(pages, self.root)

    def _finish(self, folder: str, step: int, again: bool = False) -> DataFrame:
        """Store what follows from the responses of a step. Doing it again changes nothing."""
        fetched = self.spark.read.schema(api.PAGE_SCHEMA).parquet(folder)
        pages = fetched.where("more is not null").drop("user_name", "tag").join(self.owners(), REQUEST)
        self._land(pages, again)
        if self.follow_up is not None:
            self.add(self.follow_up(pages, self.owners()))
        moved = fetched.groupBy(*REQUEST).agg(
            F.count("more").cast("int").alias("new"), F.sum("failed_tries").cast("int").alias("failed"), F.max(F.struct("page", "more", "failed_tries")).alias("last")
        )
        stopped, earlier = F.col("last.more").isNull(), F.when(F.col("new") == 0, F.col("failed_next")).otherwise(0)
        state = moved.join(self.state().drop("step"), REQUEST).select(
            *REQUEST,
            F.lit(step).cast("long").alias("step"),
            (F.col("pages") + F.col("new")).alias("pages"),
            (F.col("failed_tries") + F.col("failed")).alias("failed_tries"),
            F.when(stopped, F.col("last.failed_tries") + earlier).otherwise(0).alias("failed_next"),
            F.when(stopped | F.col("last.more"), F.col("pages") + F.col("new") + 1).alias("next_page"),
        )
        state = cut_lineage(self.spark, state)
        self._append("state", state)
        return state

    def last_step(self) -> int:
        return self._read("state", STATE).agg(F.max("step")).first()[0] or 0

    def recover(self) -> None:
        """Finish the step of an earlier run that stopped after its fetch."""
        step = self.last_step() + 1
        steps = f"{self.root}/requests/steps"
        for name in sinks.folder_names(self.spark, steps):
            if name.startswith(f"{step}-") and sinks.path_exists(self.spark, f"{steps}/{name}/_SUCCESS"):
                self._finish(f"{steps}/{name}", step, again=True)

    def advance(self, kind: str, fetch: Fetch, since: int = 0) -> bool:
        """One step for all open requests of a kind; returns whether any of them has more to give now.

        Requests that failed after step ``since`` wait for the next run.
        """
        step = self.last_step() + 1
        waits = (F.col("step") > since) & (F.col("failed_next") > 0)
        first = self.owners().groupBy(*REQUEST).agg(F.min(F.struct("user_name", "tag")).alias("first")).select(*REQUEST, "first.*")
        asked = self.state().where((F.col("kind") == kind) & F.col("next_page").isNotNull() & ~waits).join(first, REQUEST)
        folder = f"{self.root}/requests/steps/{step}-{uuid.uuid4().hex[:12]}"
        fetch(cut_lineage(self.spark, asked), PAGES_PER_STEP).write.parquet(folder)
        goes_on = not self._finish(folder, step).where("next_page is not null and failed_next = 0").isEmpty()
        sinks.remove_own_folder(self.spark, folder)
        return goes_on

    def run(self, fetch: Fetch, kinds: tuple[str, ...] = ("questions", "answers")) -> int:
        """Fetch all that the API gives now, and list the rest in ``unfinished/``; returns the number of steps."""
        self.recover()
        since = self.last_step()
        for kind in kinds:
            while self.advance(kind, fetch, since):
                pass
        self.unfinished().write.mode("overwrite").parquet(f"{self.root}/unfinished")
        return self.last_step() - since
