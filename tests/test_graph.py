"""Links, components, PageRank and near duplicates against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpusmill.plans import links, sql
from tests import brute
from tests.compare import duck

HREF = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*["']([^"']*)["']""", re.I | re.S)
QURL = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?/questions/([0-9]+)(?:/[^?#]*)?(?:[?#].*)?$")
BODIES = f"""WITH {sql.latest_questions_cte()}, {sql.latest_answers_cte()}
SELECT question_id, body FROM latest_q UNION ALL SELECT question_id, body FROM latest_a"""


def brute_links(data_dir):
    out = Counter()
    for src, body in duck(data_dir, BODIES):
        for href in HREF.findall(body or ""):
            m = QURL.match(href)
            if m and int(m.group(1)) != src:
                out[(src, int(m.group(1)))] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_question_links(spark, data_root, scale):
    data_dir = str(data_root / scale)
    got = {(r[0], r[1]): r[2] for r in links.question_links(spark, data_dir).collect()}
    want = brute_links(data_dir)
    assert got == dict(want) and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_question_links_sql_agrees(data_root, scale):
    data_dir = str(data_root / scale)
    assert {(r[0], r[1]): r[2] for r in duck(data_dir, links.QUESTION_LINKS_SQL)} == dict(brute_links(data_dir))


def components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_linked_question_components(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    want = components(brute_links(data_dir))
    got = {r[0]: (r[1], r[2]) for r in links.linked_question_components(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("hubs", [10_000, 20, 1])
def test_components_of_long_chain(spark, monkeypatch, hubs):
    from corpusmill.operators import graph

    monkeypatch.setattr(graph, "HUBS", hubs)
    # A made-up path graph plus a star, to exercise many rounds.
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + j) for j in range(1, 30)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: r[1] for r in graph.connected_components(spark, df).collect()}
    assert got == {x: c for x, (c, _) in components(edges).items()}


def test_edges_of_hubs_are_not_shuffled_to_them(spark):
    from corpusmill.operators import graph

    # A made-up star of 5,000 nodes among pairs: only the pairs go through the shuffled join.
    edges = spark.range(1, 5001).selectExpr("0L a", "id b").unionByName(spark.range(10_000, 20_000, 2).selectExpr("id a", "id + 1 b"))
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("degree"))
    joined = graph._with_least(edges, least, 100)
    assert joined.count() == 10_000 and joined.where("a = 0").select("m").distinct().collect() == [(1,)]
    joins = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert [("strategy=broadcast" in j) for j in joins if "Inner" in j] == [True, False]
    assert all("strategy=broadcast" in j for j in joins if "LeftAnti" in j)


def test_question_link_rank(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    edges = list(brute_links(data_dir))
    nodes = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    out = Counter(a for a, _ in edges)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(r[idx[x]] for x in nodes if out[x] == 0) / n
        for a, b in edges:
            new[idx[b]] += 0.85 * r[idx[a]] / out[a]
        r = new
    got = {row[0]: row[1] for row in links.question_link_rank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) <= 1e-4 * r[idx[x]]
    assert abs(sum(got.values()) - 1) < 1e-6


def shingles(data_dir):
    rows = duck(data_dir, f"WITH {sql.latest_questions_cte()} SELECT question_id, title, body FROM latest_q "
                          "WHERE title IS NOT NULL AND body IS NOT NULL")
    out = {}
    for qid, title, body in rows:
        t = brute.tokens("\n".join([brute.html_to_text(title), brute.html_to_text(body)]))
        if len(t) >= 5:
            out[qid] = {" ".join(t[i:i + 5]) for i in range(len(t) - 4)}
    return out


def brute_pairs(sets, threshold):
    index = defaultdict(set)
    for q, s in sets.items():
        for sh in s:
            index[sh].add(q)
    cands = set()
    for qs in index.values():
        qs = sorted(qs)
        if len(qs) > 1:
            cands.update((a, b) for i, a in enumerate(qs) for b in qs[i + 1:])
    out = {}
    for a, b in cands:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out
