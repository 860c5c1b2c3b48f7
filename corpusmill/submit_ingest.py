"""The ingest job as a program, for ``spark-submit`` or ``python -m corpusmill.submit_ingest``.

Fetches the questions of each tag by week, then their answers, and stores all
responses untouched below ``{root}/input``. A scheduler submits the same command
again and again: each run goes on where the last one stopped, adds the weeks that
are over since, and fetches no stored page again.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.plans import clean, ingest, tags
from corpusmill.sources import paths
from corpusmill.sources.api import HttpTransport


def day(text: str) -> int:
    """Epoch seconds at the start of a day (UTC)."""
    return int(datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp())


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Fetch the questions of tags, and their answers, into the raw zone.")
    parser.add_argument("--env", required=True, help="'local' runs on this machine, any other name on the submitting cluster")
    parser.add_argument("--root", required=True, help="folder that gets input/, requests/ and unfinished/")
    parser.add_argument("--user", required=True, help="for whom to store the pages")
    parser.add_argument("--tag", action="append", dest="tags", type=paths.check_tag, help=f"may be repeated; {clean.DEFAULT_TAG} if absent")
    parser.add_argument("--since", required=True, type=day, help="first day to fetch, as 2025-01-31; keep it from run to run")
    parser.add_argument("--until", type=day, help="day after the last one; up to now if absent")
    parser.add_argument("--concurrency", type=int, default=4, help="requests at a time")
    args = parser.parse_args(argv)
    args.tags = args.tags or [clean.DEFAULT_TAG]
    return args


def weekly_requests(spark: SparkSession, user: str, tags_wanted: Sequence[str], since: int, until: int) -> DataFrame:
    """Question requests for each tag and week. A week that is not over waits for a later run, so none is fetched by halves."""
    until = since + (until - since) // tags.WEEK_SECONDS * tags.WEEK_SECONDS
    spans = spark.createDataFrame([(user, tag, since, until) for tag in tags_wanted], "user_name string, tag string, from_date long, to_date long")
    return ingest.question_requests(tags.weekly_windows(spans.where(F.col("from_date") < F.col("to_date"))))


def main(argv: Sequence[str] | None = None, transport=None) -> int:
    """Run the job and return the number of requests left unfinished. ``API_KEY`` may hold a key for a higher quota."""
    args = arguments(argv)
    builder = SparkSession.builder.appName(f"ingest ({args.env})")
    if args.env == "local":
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    until = args.until or int(datetime.now(timezone.utc).timestamp())
    requests = weekly_requests(spark, paths.check_user(args.user), args.tags, args.since, until)
    transport = transport or HttpTransport(key=os.environ.get("API_KEY"))
    return ingest.ingest(spark, requests, args.root, transport, args.concurrency).unfinished().count()


if __name__ == "__main__":
    print(main(), "requests unfinished")
