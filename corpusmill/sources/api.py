"""Fetching raw pages from the Q&A site's public web API, on the executors.

Requests are rows of a DataFrame: one per (tag, date window) for questions and
one per batch of at most 100 question ids for answers. ``fetch_pages`` runs
them with ``mapInPandas``; the number of partitions caps how many requests run
at once, which is how the API quota is respected across a cluster. Each task
follows ``has_more`` page by page, sleeps for any ``backoff`` the API asks
for, tries failed calls again, and returns the responses untouched, so that nothing
is parsed before it is stored. Store the pages (``raw_zone.store_pages``) before reading ids out of
them, so re-evaluating a plan never calls the API twice.

A transport performs one call. :class:`HttpTransport` talks to the real API;
:class:`RecordedTransport` answers from recorded responses, for runs without
network.
"""

from __future__ import annotations

import gzip
import http.client
import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Transports and the fetch loop travel to the executors by value, so the
# workers need no installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        # Tries without success before this response, itself included if it is none.
        T.StructField("failed_tries", T.IntegerType()),
        # Whether the API has more pages; null if the response is no page.
        T.StructField("more", T.BooleanType()),
    ]
)


def question_request_key(tag: str, from_date: int, to_date: int) -> str:
    """The request key of a question window, as stored with its pages."""
    return f"tagged={tag}&fromdate={from_date}&todate={to_date}"


def question_parameters(request_key: str) -> dict[str, str]:
    """The parts of a question request's key, as written: a ``+`` in a tag such as ``c++`` is no space."""
    return dict(part.split("=", 1) for part in request_key.split("&"))


def decoded_body(data: bytes, encoding: str | None) -> str:
    """Text of a response, which the API sends compressed."""
    if encoding == "gzip":
        data = gzip.decompress(data)
    elif encoding == "deflate":
        data = zlib.decompress(data, wbits=zlib.MAX_WBITS if data[:1] == b"x" else -zlib.MAX_WBITS)
    return data.decode("utf-8", errors="replace")


class HttpTransport:
    """Calls the public API over HTTPS. Only plain module state, so it pickles to executors."""

    def __init__(self, base_url: str = "https://api.stackexchange.com/2.3", site: str = "stackoverflow",
                 key: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.site = site
        self.key = key
        self.timeout = timeout

    def get(self, kind: str, tag: str, request_key: str, page: int) -> tuple[int, str]:
        params = {"site": self.site, "page": page, "pagesize": 100, "filter": "withbody"}
        if self.key:
            params["key"] = self.key
        if kind == "questions":
            params.update(question_parameters(request_key))
            params.update({"order": "asc", "sort": "creation"})
            path = "/questions"
        else:
            path = f"/questions/{request_key}/answers"
        url = f"{self.base_url}{path}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, decoded_body(response.read(), response.headers.get("Content-Encoding"))
        except urllib.error.HTTPError as err:
            return err.code, decoded_body(err.read(), err.headers.get("Content-Encoding"))


class RecordedTransport:
    """Answers from recorded tries, ``{page: [payload, ...]}`` in the order they were made."""

    def __init__(self, tries: dict[int, list[str]]):
        self.tries = {page: list(payloads) for page, payloads in tries.items()}

    def get(self, kind: str, tag: str, request_key: str, page: int) -> tuple[int, str] | None:
        left = self.tries.get(page)
        return (200, left.pop(0)) if left else None


def _envelope(payload: str) -> dict | None:
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _good(doc: dict | None) -> bool:
    return doc is not None and "error_id" not in doc and isinstance(doc.get("items"), list)


def is_good_page(payload: str) -> bool:
    """Whether a response is an envelope with items and no error."""
    return _good(_envelope(payload))


def fetch_request(transport, user: str, tag: str, kind: str, request_key: str, max_tries: int | None = 6,
                  sleep=time.sleep, first_page: int = 1, max_pages: int | None = None) -> Iterator[tuple]:
    """The pages of one request, following ``has_more`` to its end; yields rows of ``PAGE_SCHEMA``.

    Any response without items (throttling, a server error, a truncated text) and
    any network error is tried again, after the time that the API asks for or a
    doubling wait. A page that still fails is yielded as received and ends the
    request, to be resumed with ``first_page``. Without ``max_tries`` a page is
    tried until the transport returns nothing. ``max_pages`` stops earlier.
    """
    page, more = first_page, True
    while more and (max_pages is None or page < first_page + max_pages):
        doc, payload, tries = None, None, 0
        while not _good(doc) and (max_tries is None or tries < max_tries):
            if tries:
                sleep(float((doc or {}).get("backoff") or 2.0**tries))
            try:
                response = transport.get(kind, tag, request_key, page)
            except (OSError, http.client.HTTPException):  # refused, timed out or broken off: nothing arrived
                response = 0, ""
            if response is None:
                break
            tries, payload = tries + 1, response[1]
            doc = _envelope(payload)
        if payload is None:
            return
        more = doc.get("has_more") is True if _good(doc) else None
        yield (user, tag, kind, request_key, page, datetime.now(timezone.utc).replace(tzinfo=None), payload, tries - _good(doc), more)
        if more and doc.get("backoff"):
            sleep(float(doc["backoff"]))
        page += 1


def page_frames(rows: Iterator[tuple], size: int) -> Iterator[pd.DataFrame]:
    """Rows of ``PAGE_SCHEMA`` in frames of ``size`` rows."""
    while some := list(itertools.islice(rows, size)):
        yield pd.DataFrame(some, columns=[f.name for f in PAGE_SCHEMA.fields]).astype({"more": "boolean"})


def fetch_pages(requests: DataFrame, transport, concurrency: int = 8, max_pages: int | None = None) -> DataFrame:
    """Raw pages for every row of ``requests(user_name, tag, kind, request_key, next_page)``, from ``next_page`` on.

    ``concurrency`` partitions run at once at most; turn speculation off for
    these jobs, as a speculative copy would spend quota twice. Pages leave the
    task one by one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                yield from page_frames(fetch_request(transport, r.user_name, r.tag, r.kind, r.request_key, first_page=r.next_page, max_pages=max_pages), 1)

    spread = requests.select("user_name", "tag", "kind", "request_key", "next_page").repartition(concurrency, "request_key")
    return spread.mapInPandas(run, PAGE_SCHEMA)
