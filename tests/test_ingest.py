"""Fetching through a transport: paging, backoff, retries, and the whole ingest job."""

from __future__ import annotations

import gzip
import json
import sys
import zlib

from pyspark import cloudpickle
from pyspark.sql import functions as F

from corpusmill.plans import ingest
from corpusmill.sources import api
from corpusmill.sources.tables import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Made-up API responses for the tests, keyed by (kind, request_key, page)."""

    def __init__(self, responses):
        self.responses = responses
        self.calls = []

    def get(self, kind, tag, request_key, page):
        self.calls.append((kind, request_key, page))
        script = self.responses.get((kind, request_key, page))
        if script is None:
            return 200, json.dumps({"items": [], "has_more": False})
        if isinstance(script, list):
            return script.pop(0)
        return script


def test_fetch_request_follows_pages_backoff_and_retries():
    pages = {
        ("questions", "k", 1): (200, json.dumps({"items": [{"question_id": 1}], "has_more": True, "backoff": 7})),
        ("questions", "k", 2): [(503, "busy"), (200, json.dumps({"items": [{"question_id": 2}], "has_more": True}))],
        ("questions", "k", 3): (200, json.dumps({"items": [], "has_more": False})),
    }
    transport = ScriptedTransport(pages)
    slept = []
    rows = list(api.fetch_request(transport, "ana", "dbt", "questions", "k", sleep=slept.append))
    assert [r[4] for r in rows] == [1, 2, 3]
    assert slept == [7.0, 2.0]
    assert len(transport.calls) == 4


def test_nothing_is_cut_short():
    """Long chains, long backoffs and throttling, all made up."""
    throttled = json.dumps({"error_id": 502, "error_name": "throttle_violation", "backoff": 900})
    pages = {("questions", "k", n): (200, json.dumps({"items": [], "has_more": n < 1_500})) for n in range(1, 1_501)}
    pages["questions", "k", 700] = [(400, throttled), (200, "{trunc"), (200, json.dumps({"items": [], "has_more": True, "backoff": 1_000}))]
    slept = []
    rows = list(api.fetch_request(ScriptedTransport(pages), "ana", "dbt", "questions", "k", sleep=slept.append))
    assert [r[4] for r in rows] == list(range(1, 1_501))
    assert slept == [900.0, 4.0, 1000.0]


def test_a_request_that_keeps_failing_is_listed_for_later(spark):
    err = json.dumps({"error_id": 502, "error_name": "throttle_violation", "error_message": "slow down"})
    rows = list(api.fetch_request(ScriptedTransport({("answers", "1;2", 1): (400, err)}), "ana", "dbt", "answers", "1;2", sleep=lambda s: None))
    assert len(rows) == 1 and rows[0][6] == err
    rows += api.fetch_request(ScriptedTransport({}), "ana", "dbt", "answers", "3", sleep=lambda s: None)
    requests = spark.createDataFrame([("ana", "dbt", "answers", k) for k in ("1;2", "3", "4")], "user_name string, tag string, kind string, request_key string")
    left = ingest.unfinished_requests(requests, spark.createDataFrame(rows, api.PAGE_SCHEMA))
    assert sorted(r.request_key for r in left.collect()) == ["1;2", "4"]


def test_tags_and_compressed_bodies():
    key = api.question_request_key("c++", 1, 2)
    assert api.question_parameters(key) == {"tagged": "c++", "fromdate": "1", "todate": "2"}
    packed = zlib.compressobj(wbits=-15)
    for data, encoding in ((gzip.compress("\xe9".encode()), "gzip"), (zlib.compress("\xe9".encode()), "deflate"), (packed.compress("\xe9".encode()) + packed.flush(), "deflate"), ("\xe9".encode(), None)):
        assert api.decoded_body(data, encoding) == "\xe9"


class OneQuestionEach:
    """Made-up API: a question for each window, and no answers."""

    def get(self, kind, tag, request_key, page):
        item = {"question_id": zlib.crc32(request_key.encode()), "title": "t", "tags": [tag], "creation_date": 1}
        return 200, json.dumps({"items": [item] if kind == "questions" else [], "has_more": False})


def test_ingest(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    keys = {r.request_key for r in ingest.question_requests(ingest.planned_windows(spark, data_dir)).collect()}
    landed = ingest.ingest_tags(spark, data_dir, str(tmp_path / "root"), OneQuestionEach(), concurrency=4)
    assert {r.request_key for r in landed.where(F.col("kind") == "questions").collect()} == keys
    answered = {int(i) for r in landed.where(F.col("kind") == "answers").collect() for i in r.request_key.split(";")}
    assert answered == {zlib.crc32(k.encode()) for k in keys}


def good_chain(tries: dict, kind: str, key: str) -> list[dict]:
    """The items of a request's recorded pages, as far as its chain goes."""
    items, page, more = [], 1, True
    while more:
        good = [p for p in tries.get((kind, key, page), []) if api.is_good_page(p)]
        items += json.loads(good[0])["items"] if good else []
        more = bool(good) and json.loads(good[0]).get("has_more") is True
        page += 1
    return items


def newest(items: list[dict], key: str, order: list[str]) -> dict:
    """The newest item of each id; an absent field comes last."""
    rank = lambda item: [(item.get(f) is not None, item.get(f) if item.get(f) is not None else 0) for f in order]
    best = {}
    for item in items:
        if item.get(key) is not None and (item[key] not in best or rank(item) > rank(best[item[key]])):
            best[item[key]] = item
    return best


def test_ingest_and_clean(spark, sf, tmp_path):
    got = ingest.ingest_and_clean(spark, sf, str(tmp_path)).collect()
    tries = {}
    for r in spark.read.parquet(f"{sf}/api_responses.parquet").orderBy("response_id").collect():
        tries.setdefault((r.kind, r.request_key, r.page), []).append(r.payload)
    asked = {}
    for r in ingest.question_requests(ingest.planned_windows(spark, sf)).collect():
        asked.setdefault((r.user_name, r.tag), []).extend(good_chain(tries, "questions", r.request_key))
    want = set()
    for owner, items in asked.items():
        questions = newest(items, "question_id", ["last_activity_date", "title", "body", "accepted_answer_id"])
        found = [a for q in questions for a in good_chain(tries, "answers", str(q)) if a.get("question_id") is not None]
        answers = newest(found, "answer_id", ["last_activity_date", "body", "score", "question_id"])
        for i, q in questions.items():
            own = [a for a in answers.values() if a["question_id"] == i]
            if own:
                best = min(own, key=lambda a: (a["answer_id"] != q.get("accepted_answer_id"), a.get("score") is None, -(a.get("score") or 0), a["answer_id"]))
                want.add((*owner, i, q.get("title"), q.get("body"), best.get("body")))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    assert spark.read.parquet(f"{tmp_path}/unfinished").count() > 0
    assert (tmp_path / "cleaned" / got[0].user_name / got[0].tag).is_dir()


def test_recorded_tries_of_few_requests_stay_where_they_are(spark):
    # Made-up responses.
    tries = spark.createDataFrame([(i, "answers", str(i), 1, '{"items": [], "has_more": false}') for i in range(5)], "response_id long, kind string, request_key string, page int, payload string")
    requests = spark.createDataFrame([("answers", "3", "ana", "sql", 1, 0)], "kind string, request_key string, user_name string, tag string, next_page int, failed_next int")
    pages = ingest.recorded(tries)(cut_lineage(spark, requests), 10)
    assert [(r.request_key, r.page, r.more) for r in pages.collect()] == [("3", 1, False)]
    assert "SortMergeJoin" not in pages._jdf.queryExecution().sparkPlan().toString()
