"""Ingest runs that break off and go on. All API responses are made up for the tests."""

from __future__ import annotations

import json
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle

from corpusmill import submit_ingest
from corpusmill.plans import ingest
from corpusmill.sources import api, raw_zone
from corpusmill.sources.ledger import RequestLedger

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUESTS = "user_name string, tag string, kind string, request_key string"
WINDOWS = [("ana", "dbt", "questions", "w1"), ("ana", "dbt", "questions", "w2"), ("ben", "dbt", "questions", "w1")]


class Api:
    """Three pages of two questions for each window and one page of answers. Some pages fail while ``down``; calls are noted in a file."""

    def __init__(self, log: Path, fails=(), down=True):
        self.log, self.fails, self.down = str(log), set(fails), down

    def get(self, kind, tag, request_key, page):
        with open(self.log, "a") as f:
            f.write(f"{kind} {request_key} {page}\n")
        if self.down and (request_key, page) in self.fails:
            return 503, json.dumps({"error_id": 503, "backoff": 0.001})
        if kind == "answers":
            ids = [int(i) for i in request_key.split(";")]
            return 200, json.dumps({"items": [{"answer_id": 1000 + i, "question_id": i, "body": "b"} for i in ids], "has_more": False})
        first = 10 * int(request_key[1:]) + 2 * page
        return 200, json.dumps({"items": [{"question_id": i, "title": "t"} for i in (first, first + 1)], "has_more": page < 3})

    def calls(self):
        return Counter(Path(self.log).read_text().split("\n")[:-1])


def stored(spark, root):
    return sorted((r.user_name, r.kind, r.request_key, r.page) for r in raw_zone.read_pages(spark, root).collect())


def every_page(answers):
    windows = [(user, "questions", w, page) for user, _, _, w in WINDOWS for page in (1, 2, 3)]
    return sorted(windows + answers)


def test_a_broken_request_is_listed_and_resumed(spark, tmp_path):
    root, requests = str(tmp_path / "root"), spark.createDataFrame(WINDOWS, REQUESTS)
    down = Api(tmp_path / "first", fails=[("w1", 2)])
    ledger = ingest.ingest(spark, requests, root, down, concurrency=2)
    left = {(r.user_name, r.request_key, r.next_page, r.failed_tries) for r in spark.read.parquet(f"{root}/unfinished").collect()}
    assert left == {("ana", "w1", 2, 6), ("ben", "w1", 2, 6)}
    assert down.calls()["questions w1 2"] == 6 and down.calls()["questions w1 1"] == 1

    up = Api(tmp_path / "second", down=False)
    ledger = ingest.ingest(spark, requests, root, up, concurrency=2)
    assert ledger.unfinished().count() == 0 and spark.read.parquet(f"{root}/unfinished").count() == 0
    again = down.calls() & up.calls()
    assert set(again) == {"questions w1 2"}, "stored pages were fetched again"
    pages = stored(spark, root)
    assert len(pages) == len(set(pages))
    assert [p for p in pages if p[1] == "questions"] == every_page([])
    asked = Counter((user, int(i)) for user, kind, key, _ in pages if kind == "answers" for i in key.split(";"))
    assert asked == Counter({(user, 10 * int(w[1:]) + i): 1 for user, _, _, w in WINDOWS for i in range(2, 8)})

    idle = Api(tmp_path / "third", down=False)
    Path(idle.log).touch()
    ingest.ingest(spark, requests, root, idle)
    assert not idle.calls() and stored(spark, root) == pages


@pytest.mark.parametrize("stops_at", ["_land", "add", "_append"])
def test_a_run_that_dies_after_its_fetch_is_finished_by_the_next(spark, tmp_path, monkeypatch, stops_at):
    root, requests = str(tmp_path / "root"), spark.createDataFrame(WINDOWS, REQUESTS)
    ledger = RequestLedger(spark, root, ingest.answers_by_question)
    ledger.add(requests)
    api_calls = Api(tmp_path / "log", down=False)
    with monkeypatch.context() as m:
        m.setattr(ledger, stops_at, lambda *args, **more: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.run(ingest.live(api_calls, 2))
    RequestLedger(spark, root, ingest.answers_by_question).run(ingest.live(api_calls, 2))
    assert max(api_calls.calls().values()) == 1, "a page was fetched twice"
    answers = [(user, "answers", str(10 * int(w[1:]) + i), 1) for user, _, _, w in WINDOWS for i in range(2, 8)]
    assert stored(spark, root) == every_page(answers)


def test_late_owners_get_the_stored_pages(spark, tmp_path):
    root, calls = str(tmp_path / "root"), Api(tmp_path / "log", down=False)
    for some in (WINDOWS[:2], WINDOWS[2:], WINDOWS):
        ledger = RequestLedger(spark, root)
        ledger.add(spark.createDataFrame(some, REQUESTS))
        ledger.run(ingest.live(calls, 2), kinds=("questions",))
    assert max(calls.calls().values()) == 1 and stored(spark, root) == every_page([])


def test_long_chains_take_several_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("corpusmill.sources.ledger.PAGES_PER_STEP", 2)
    calls = Api(tmp_path / "log", down=False)
    ledger = RequestLedger(spark, str(tmp_path / "root"))
    ledger.add(spark.createDataFrame(WINDOWS[:1], REQUESTS))
    assert ledger.run(ingest.live(calls, 1)) == 2
    assert [(r.pages, r.next_page) for r in ledger.state().collect()] == [(3, None)]


def test_network_errors_are_failed_tries():
    class Unplugged:
        left = [ConnectionRefusedError(), TimeoutError(), (200, json.dumps({"items": [], "has_more": False}))]

        def get(self, *request):
            answer = self.left.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return answer

    rows = list(api.fetch_request(Unplugged(), "ana", "dbt", "questions", "w1", sleep=lambda s: None))
    assert [(r[4], r[7], r[8]) for r in rows] == [(1, 2, False)]


def followed(tries, kind, key):
    """Pages, failed tries and next page of a request, by its recorded tries alone."""
    page, failed = 1, 0
    while True:
        good = None
        for payload in tries.get((kind, key, page), []):
            if api.is_good_page(payload):
                good = json.loads(payload)
                break
            failed += 1
        if good is None:
            return page - 1, failed, page
        if good.get("has_more") is not True:
            return page, failed, None
        page += 1


def test_state_after_all_recorded_tries(spark, sf, tmp_path):
    got = {(r.kind, r.request_key): r[2:] for r in ingest.scheduled_ingest(spark, sf, str(tmp_path)).collect()}
    tries = {}
    for r in spark.read.parquet(f"{sf}/api_responses.parquet").orderBy("response_id").collect():
        tries.setdefault((r.kind, r.request_key, r.page), []).append(r.payload)
    keys = {("questions", r.request_key) for r in ingest.question_requests(ingest.planned_windows(spark, sf)).collect()}
    for _, key in list(keys):
        for page in range(1, followed(tries, "questions", key)[0] + 1):
            good = next(p for p in tries["questions", key, page] if api.is_good_page(p))
            keys |= {("answers", str(i["question_id"])) for i in json.loads(good)["items"] if i.get("question_id") is not None}
    assert got == {k: followed(tries, *k) for k in keys}
    assert {g[2] is None for g in got.values()} == {True, False}

    good = lambda *page: next(p for p in tries[page] if api.is_good_page(p))
    pages = {(r.kind, r.request_key, r.page): r.payload for r in RequestLedger(spark, str(tmp_path)).pages().collect()}
    assert pages == {(*k, page): good(*k, page) for k, (n, _, _) in got.items() for page in range(1, n + 1)}


def test_submitted_job(spark, tmp_path):
    common = ["--env", "test", "--root", str(tmp_path / "root"), "--user", "ana", "--since", "2025-01-01"]
    assert submit_ingest.arguments(common).tags == ["python-polars"]
    with pytest.raises(SystemExit):
        submit_ingest.arguments([*common, "--tag", "../x"])

    class Empty:
        def get(self, *request):
            return 200, json.dumps({"items": [], "has_more": False})

    for until, weeks in (("2025-01-20", 2), ("2025-01-22", 3)):
        assert submit_ingest.main([*common, "--until", until, "--tag", "c++", "--tag", "dbt"], Empty()) == 0
        pages = raw_zone.read_pages(spark, str(tmp_path / "root")).collect()
        assert Counter(r.tag for r in pages) == {"c++": weeks, "dbt": weeks}
