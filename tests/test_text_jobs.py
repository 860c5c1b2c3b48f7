"""Values of the text, request and estimate jobs, against plain Python over the same rows."""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from corpusmill.functions import entities
from corpusmill.plans import clean, corpus, profiles, sql
from tests.compare import duck

BODIES = f"""WITH {sql.latest_questions_cte()}, {sql.latest_answers_cte()}
SELECT 'question', question_id, body FROM latest_q UNION ALL SELECT 'answer', answer_id, body FROM latest_a"""
TITLES = f"WITH {sql.latest_questions_cte()} SELECT question_id, title, body FROM latest_q"


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_root) -> str:
    return str(data_root / request.param)


def plain(fragment: str | None) -> str | None:
    """Text of an HTML fragment, by the stated rules."""
    if fragment is None:
        return None
    for element in (r"<!--.*?-->", r"<script\b.*?</script>", r"<style\b.*?</style>"):
        fragment = re.sub(element, "", fragment, flags=re.S | re.I)
    fragment = re.sub(r"<br\s*/?>|</(?:p|div|li|pre|blockquote|h[1-6]|tr|title)>", "\n", fragment, flags=re.I)
    return html.unescape(re.sub(r"<[A-Za-z/!][^>]*>", "", fragment)).strip("\n")


def test_rendered_and_plain_documents(spark, tables):
    docs = duck(tables, clean.CLEAN_TAG_SQL)
    assert {tuple(r) for r in clean.clean_tag_plain_text(spark, tables).collect()} == {(i, *map(plain, rest)) for i, *rest in docs}
    names = ["question_id", "title", "question_body", "response_body"]
    assert {r.question_id: json.loads(r.json) for r in clean.render_document_json(spark, tables).collect()} == {d[0]: dict(zip(names, d)) for d in docs}


def test_estimates_stay_within_their_errors(spark, tables):
    people = defaultdict(set)
    for r in profiles._latest_answers_with_owner(spark, tables).collect():
        people[r.tag].update({r.user_id} - {None})
    got = dict(map(tuple, profiles.approx_distinct_answerers_per_tag(spark, tables).collect()))
    assert got.keys() == people.keys()
    assert all(abs(got[t] - len(p)) <= (5 if len(p) < 100 else 0.05 * len(p)) for t, p in people.items())
    waits = defaultdict(list)
    for r in profiles._first_answer_latency(spark, tables).collect():
        waits[r.tag].append(r.latency)
    for r in profiles.approx_answer_latency_quantiles(spark, tables).collect():
        ranked = sorted(waits.pop(r.tag))
        assert r.questions == len(ranked)
        for q, value in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            low, high = ranked.index(value) + 1, len(ranked) - ranked[::-1].index(value)
            assert low - 0.01 * len(ranked) - 1 <= q * len(ranked) <= high + 0.01 * len(ranked) + 1
    assert not waits


def test_entities_in_parts_of_a_batch():
    values = [None, "a &amp; b", "plain", "", "&lt;&#233;"] * (entities.SLICE_TEXTS // 2)
    want = [v if v is None else html.unescape(v) for v in values]
    assert entities.unescape_texts(pa.array(values)).to_pylist() == want
    assert entities.unescape_texts(pa.array(values)[3:]).to_pylist() == want[3:]
    assert entities.unescape_texts(pa.array([], "string")).to_pylist() == []
