"""The ingest job: questions by tag and window, then their answers by id batches, landed raw."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import pages as page_ops
from corpusmill.plans import raw
from corpusmill.plans import tags as tag_plans
from corpusmill.sources import api, raw_zone, sinks
from corpusmill.sources.ledger import REQUEST, Fetch, RequestLedger
from corpusmill.sources.tables import table_path, work_folder


#: Open requests that may be sent to every executor: about 20 MB.
BROADCAST_REQUESTS = 100_000


def question_key() -> Column:
    """The request key of a planned window's row."""
    return F.concat(
        F.lit("tagged="), F.col("tag"), F.lit("&fromdate="), F.col("window_start").cast("string"),
        F.lit("&todate="), F.col("window_end").cast("string"),
    )


def question_requests(windows: DataFrame) -> DataFrame:
    """Question requests ``(user_name, tag, kind, request_key)`` from planned windows."""
    return windows.select("user_name", "tag", F.lit("questions").alias("kind"), question_key().alias("request_key")).distinct()


def planned_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly windows of the valid fetch requests, with the requesting user."""
    users = tag_plans._requests_with_tags(spark, data_dir).select("request_id", "user_name")
    return tag_plans.plan_fetch_windows(spark, data_dir).join(users, "request_id")


def fetch_question_pages(spark: SparkSession, data_dir: str, transport, concurrency: int = 8) -> DataFrame:
    """Raw question pages for every planned window of the valid fetch requests."""
    requests = question_requests(planned_windows(spark, data_dir))
    return api.fetch_pages(requests.withColumn("next_page", F.lit(1)), transport, concurrency)


def unfinished_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests none of whose stored pages is a good last one, to be fetched again."""
    last = page_ops.classify(pages).where(F.col("good") & (F.coalesce(F.get_json_object("payload", "$.has_more"), F.lit("false")) != "true"))
    return requests.join(last.select("kind", "request_key").distinct(), ["kind", "request_key"], "left_anti").select(requests.columns)


def live(transport, concurrency: int = 8) -> Fetch:
    """Fetches from the API, with ``concurrency`` requests at a time."""
    return lambda requests, max_pages: api.fetch_pages(requests, transport, concurrency, max_pages)


def recorded(tries: DataFrame, max_tries: int = 6) -> Fetch:
    """Fetches from the recorded tries of earlier requests, in the order of ``response_id``, without waits.

    Runs the same loop as against the API. A row holds what was recorded of one
    request for a step's pages alone.
    """

    def fetch(requests: DataFrame, max_pages: int) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def fetched(batch: pd.DataFrame) -> Iterator[tuple]:
                for r in batch.itertuples(index=False):
                    by_page = {}
                    for t in r.tries:
                        by_page.setdefault(t["page"], []).append(t["payload"])
                    by_page[r.next_page] = by_page.get(r.next_page, [])[r.failed_next :]
                    yield from api.fetch_request(api.RecordedTransport(by_page), r.user_name, r.tag, r.kind, r.request_key, max_tries, lambda seconds: None, r.next_page, max_pages)

            for batch in batches:
                yield from api.page_frames(fetched(batch), 100)

        # Later steps have few requests left: the recorded payloads stay where they are.
        few = F.broadcast(requests) if requests.count() <= BROADCAST_REQUESTS else requests
        asked = tries.select(*REQUEST, "response_id", "page", "payload").join(few, REQUEST)
        asked = asked.where((F.col("page") >= F.col("next_page")) & (F.col("page") < F.col("next_page") + max_pages))
        by_request = asked.groupBy(*REQUEST, "user_name", "tag", "next_page", "failed_next")
        return by_request.agg(F.sort_array(F.collect_list(F.struct("response_id", "page", "payload"))).alias("tries")).mapInPandas(run, api.PAGE_SCHEMA)

    return fetch


def answers_by_question(pages: DataFrame, owners: DataFrame) -> DataFrame:
    """A request for the answers to each question in new question pages."""
    items = page_ops.parse_items(pages.where("kind = 'questions'"), keep=("user_name", "tag", "kind"))
    return items.select("user_name", "tag", F.lit("answers").alias("kind"), F.col("question_id").cast("string").alias("request_key")).distinct()


def answers_in_batches(pages: DataFrame, owners: DataFrame) -> DataFrame:
    """Requests for the answers to 100 questions at most each, without questions that their owner asked about before."""
    items = page_ops.parse_items(pages.where("kind = 'questions'"), keep=("user_name", "tag", "kind"))
    asked = owners.where("kind = 'answers'").select("user_name", "tag", F.explode(F.split("request_key", ";").cast("array<long>")).alias("question_id"))
    batches = page_ops.answer_request_batches(items.join(asked, ["user_name", "tag", "question_id"], "left_anti"))
    return batches.select("user_name", "tag", F.lit("answers").alias("kind"), "request_key")


def replay(spark: SparkSession, data_dir: str, root: str | None = None, kinds: tuple[str, ...] = ("questions", "answers")) -> RequestLedger:
    """Run the ingest on the valid fetch requests again and again, until the tries of ``api_responses`` give nothing more."""
    ledger = RequestLedger(spark, root or work_folder(spark, "ingest"), answers_by_question if "answers" in kinds else None)
    ledger.add(question_requests(planned_windows(spark, data_dir)))
    fetch = recorded(spark.read.parquet(table_path(data_dir, "api_responses")))
    while ledger.run(fetch, kinds):
        pass
    return ledger


def replay_question_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The pages of every planned question window, fetched from the recorded tries of ``api_responses``.

    Requests that are not finished are listed in ``unfinished/`` below ``root``.
    """
    pages = replay(spark, data_dir, root, kinds=("questions",)).pages()
    windows = tag_plans.plan_fetch_windows(spark, data_dir).select("tag", "window_start", "window_end").distinct()
    return windows.withColumn("request_key", question_key()).join(pages.drop("tag"), "request_key").select("tag", "window_start", "window_end", "page", "payload")


def replay_answer_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The answer pages of every question that the planned windows find, fetched likewise by question id."""
    pages = replay(spark, data_dir, root).pages().where("kind = 'answers'")
    return pages.select(F.col("request_key").cast("long").alias("question_id"), "page", "payload")


def scheduled_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How far each request got once all recorded tries are used: ``next_page`` is where a later run goes on."""
    return replay(spark, data_dir, root).state().select(*REQUEST, "pages", "failed_tries", "next_page")


def ingest_and_clean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From fetch requests to documents: fetch questions, then their answers, land all pages and clean them.

    Answers come from the recorded tries of ``api_responses``; a response that
    several users or tags ask for is fetched once and landed for each. Pages go
    to the raw zone, documents to ``cleaned/{user}/{tag}`` and requests whose
    pages did not all arrive to ``unfinished/``. A later
    ``raw.run_clean_raw_zone`` needs no fetch.
    """
    root = (root or work_folder(spark, "ingest-and-clean")).rstrip("/")
    replay(spark, data_dir, root)
    return sinks.read_owned_documents(spark, root, raw.run_clean_raw_zone(spark, root))


def ingest(spark: SparkSession, requests: DataFrame, root: str, transport, concurrency: int = 8) -> RequestLedger:
    """Fetch ``requests(user_name, tag, kind, request_key)`` and the answers to the questions found, and land all pages.

    A later call with the same ``root`` goes on where this one stopped and
    fetches no stored page again. What is left is listed in ``unfinished/``.
    """
    ledger = RequestLedger(spark, root, answers_in_batches)
    ledger.recover()
    ledger.add(requests)
    ledger.run(live(transport, concurrency))
    return ledger


def ingest_tags(spark: SparkSession, data_dir: str, root: str, transport, concurrency: int = 8) -> DataFrame:
    """Ingest every planned window of the valid fetch requests; returns all pages landed so far."""
    ingest(spark, question_requests(planned_windows(spark, data_dir)), root, transport, concurrency)
    return raw_zone.read_pages(spark, root)
