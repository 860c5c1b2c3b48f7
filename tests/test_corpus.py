"""Corpus jobs against plain-Python statements of tokenizing, indexing and BM25."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusmill.functions import text
from corpusmill.operators import retrieval, revisions
from corpusmill.plans import clean, corpus
from tests import brute
from tests.compare import duck

CUTOFF_SQL = clean.CLEAN_AS_OF_SQL


@pytest.fixture(scope="module")
def docs(data_root):
    data_dir = str(data_root / "sf0.01")
    return brute.merged_corpus(duck(data_dir, clean.CLEAN_ALL_TAGS_SQL))


def test_html_to_text_cases(spark):
    from pyspark.sql import functions as F

    from corpusmill.functions import text

    cases = [
        ["<p>a</p><p>b</p>", "a\nb"],
        ["<p>x<br>y", "x\ny"],
        ["<code>List&lt;int&gt;</code>", "List<int>"],
        ["<pre><code>  if a &lt; b:\n    go()</code></pre>", "  if a < b:\n    go()"],
        ["&amp;lt; it&#39;s caf&#233;", "&lt; it's café"],
        ['<script>var t="</p>";</script><!-- ad -->ok', "ok"],
        ["1 < 2 and 3 > 2", "1 < 2 and 3 > 2"],
        ["", ""],
        [None, None],
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, html string")
    got = {r["i"]: r["t"] for r in df.select("i", text.html_to_text(F.col("html")).alias("t")).collect()}
    for i, (src, want) in enumerate(cases):
        assert got[i] == want, src
        assert brute.html_to_text(src) == want


def test_build_index(spark, data_root, docs):
    want = {}
    for d, t in docs.items():
        toks = brute.tokens(t)
        for term, tf in Counter(toks).items():
            want[(term, d)] = (tf, len(toks))
    got = {(r["term"], r["doc_id"]): (r["tf"], r["doc_len"]) for r in corpus.build_index(spark, str(data_root / "sf0.01")).collect()}
    assert got == want


def test_search_top_k(spark, data_root, docs):
    probes = pq.read_table(str(data_root / "sf0.01" / "probes.parquet")).to_pylist()
    want = {}
    for p in probes:
        for rank, d, s in brute.bm25_rank(docs, p["query"] or ""):
            want[(p["probe_id"], rank)] = (d, s)
    got = {(r["probe_id"], r["rank"]): (r["doc_id"], r["score"]) for r in corpus.search_top_k(spark, str(data_root / "sf0.01")).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and abs(got[key][1] - want[key][1]) < 1e-6, key


def test_search_skips_documents_that_cannot_win(spark, data_root):
    index = corpus.build_index(spark, str(data_root / "sf0.1")).cache()
    probes = spark.read.parquet(str(data_root / "sf0.1" / "probes.parquet")).where("target_question_id is not null")
    terms = probes.select(F.xxhash64("query").alias("q"), F.explode(F.array_distinct(text.tokens("query"))).alias("term")).distinct()
    postings = retrieval.weighted_postings(index, terms.select("term").distinct()).cache()
    matching = terms.join(postings, "term").groupBy("q", "doc_id").agg(F.sum("part").alias("score")).cache()
    scored = retrieval.candidates(terms, postings, 5)
    assert scored.count() < matching.count() / 4
    best = Window.partitionBy("q").orderBy(F.desc(F.round("score", 6)), "doc_id")
    top = lambda rows: {(r.q, r.doc_id, r.n) for r in rows.withColumn("n", F.row_number().over(best)).where("n <= 5").collect()}
    assert top(scored) == top(matching)


def test_search_with_few_or_equal_documents(spark):
    """Fewer documents than ranks, equal scores, words without documents."""
    texts = {1: "red apple", 2: "red apple", 3: "red pear pear", 4: "", 5: "plum", 6: "red red red plum apple", 7: None}
    queries = ["red", "apple red", "plum apple pear", "nothing", "", None, "red nothing", "Red RED"]
    index = retrieval.build_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for k in (1, 2, 5):
        got = sorted(map(tuple, retrieval.rank(index, spark.createDataFrame(list(enumerate(queries)), "query_id long, query string"), k).collect()))
        want = [(i, *r) for i, q in enumerate(queries) for r in brute.bm25_rank({d: t or "" for d, t in texts.items()}, q or "", k)]
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(abs(g[3] - w[3]) < 2e-6 for g, w in zip(got, want))


def test_search_hands_on_only_the_best_of_each_share(spark, monkeypatch):
    """Every document matches every query, yet each share of the documents gives no more than k."""
    monkeypatch.setattr(retrieval, "SHARE_POSTINGS", 700)
    monkeypatch.setattr(retrieval, "BLOCK_QUERIES", 2)
    texts = {d: "red " * (d % 7 + 1) + "apple " * (d % 5 + 1) + ("pear" if d % 50 == 0 else "") for d in range(1000)}
    queries = ["red", "apple red", "pear red", "pear", "apple"]
    index = retrieval.build_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    terms = spark.createDataFrame([(i, t) for i, q in enumerate(queries) for t in q.split()], "q long, term string")
    shares = -(-index.count() // 700)
    assert retrieval.candidates(terms, retrieval.weighted_postings(index, terms.select("term").distinct()), 3).count() <= len(queries) * 3 * shares
    got = sorted(map(tuple, retrieval.rank(index, spark.createDataFrame(list(enumerate(queries)), "query_id long, query string"), 3).collect()))
    want = [(i, *r) for i, q in enumerate(queries) for r in brute.bm25_rank(texts, q, 3)]
    assert [g[:3] for g in got] == [w[:3] for w in want]


def test_model_test_set(spark, data_root, docs, tmp_path):
    data_dir = str(data_root / "sf0.01")
    got = {r.probe_id: r for r in corpus.model_test_set(spark, data_dir, str(tmp_path / "set")).collect()}
    probes = pq.read_table(f"{data_dir}/probes.parquet").to_pylist()
    answers = {}
    for tag, doc_id, _, _, response in sorted(duck(data_dir, clean.CLEAN_ALL_TAGS_SQL), key=lambda r: r[0]):
        answers.setdefault(doc_id, None if response is None else brute.html_to_text(response))
    assert got.keys() == {p["probe_id"] for p in probes if brute.tokens(p["query"] or "")}
    for p in probes:
        if p["probe_id"] in got:
            r, ids = got[p["probe_id"]], [d for _, d, _ in brute.bm25_rank(docs, p["query"])]
            assert (r.query, r.context_ids, r.context) == (p["query"], ids, "\n\n".join(docs[d] for d in ids))
            assert r.expected_answer == answers.get(p["target_question_id"])
    lines = [json.loads(line) for f in (tmp_path / "set").glob("*.json") for line in f.read_text().splitlines()]
    assert len(lines) == len(got) and all(line["query"] == got[line["probe_id"]].query and "expected_answer" in line for line in lines)


def test_evaluate_retrieval(spark, data_root, docs):
    data_dir = str(data_root / "sf0.01")
    probes = [p for p in pq.read_table(str(data_root / "sf0.01" / "probes.parquet")).to_pylist()
              if p["target_question_id"] is not None and brute.tokens(p["query"] or "")]
    before = brute.merged_corpus(duck(data_dir, CUTOFF_SQL))
    want = {}
    for name, c in [("before", before), ("after", docs)]:
        ranks = []
        for p in probes:
            hit = [r for r, d, _ in brute.bm25_rank(c, p["query"]) if d == p["target_question_id"]]
            ranks.append(hit[0] if hit else None)
        hits = sum(r is not None for r in ranks)
        want[name] = (len(probes), hits, hits / len(probes), sum(1 / r for r in ranks if r) / len(probes))
    got = {r["corpus"]: (r["probes"], r["hits"], r["hit_rate"], r["mrr"]) for r in corpus.evaluate_retrieval(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-9 and abs(got[k][3] - want[k][3]) < 1e-9


def test_retrieval_change(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = {r.metric: r for r in corpus.retrieval_change(spark, data_dir).collect()}
    measured = {r.corpus: r for r in corpus.evaluate_retrieval(spark, data_dir).collect()}
    assert got.keys() == {"hit_rate", "mrr"}
    for metric, r in got.items():
        assert [r.before, r.after] == pytest.approx([measured["before"][metric], measured["after"][metric]])
        assert r.difference == pytest.approx(r.after - r.before) and r.low <= r.difference <= r.high
    # The interval of a share of n probes is about four standard errors wide.
    hits, n = got["hit_rate"], measured["after"].probes
    moved = abs(hits.difference)
    assert hits.high - hits.low == pytest.approx(3.92 * (moved * (1 - moved) / n) ** 0.5, rel=0.6, abs=0.02)


def test_chunk_documents(spark, data_root, docs):
    want = {}
    for d, t in docs.items():
        toks = brute.tokens(t)
        for i in range(0, len(toks), 200):
            part = toks[i:i + 200]
            want[(d, i // 200)] = (len(part), " ".join(part))
    got = {(r["doc_id"], r["chunk_index"]): (r["n_tokens"], r["text"]) for r in corpus.chunk_documents(spark, str(data_root / "sf0.01")).collect()}
    assert got == want


def test_corpus_stats_by_tag(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    per_tag = {}
    for tag, qid, title, qb, rb in duck(data_dir, clean.CLEAN_ALL_TAGS_SQL):
        per_tag.setdefault(tag, []).append(len(brute.tokens(brute.corpus_text(title, qb, rb))))
    want = {t: (len(v), sum(v), sum(v) / len(v), max(v)) for t, v in per_tag.items()}
    got = {r["tag"]: (r["documents"], r["tokens"], r["avg_tokens"], r["max_tokens"]) for r in corpus.corpus_stats_by_tag(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:2] == want[t][:2] and abs(got[t][2] - want[t][2]) < 1e-9 and got[t][3] == want[t][3]


def test_approx_top_terms_within_bounds(spark, data_root, docs):
    df = Counter()
    n = 0
    for t in docs.values():
        toks = set(brute.tokens(t))
        n += bool(toks)
        df.update(toks)
    f = sorted(df.values(), reverse=True)[99]
    got = {r["term"]: r["df_estimate"] for r in corpus.approx_top_terms(spark, str(data_root / "sf0.01")).collect()}
    assert len(got) == 100
    for term, est in got.items():
        assert abs(est - df[term]) <= 0.01 * n and df[term] >= f - 0.02 * n
    for term, true in df.items():
        if true >= f + 0.02 * n:
            assert term in got


def test_postings_are_counted_where_their_document_is(spark, capsys):
    index = retrieval.build_index(spark.createDataFrame([(1, "b a B"), (2, ""), (3, None), (4, "a")], "doc_id long, text string"))
    assert sorted(map(tuple, index.collect())) == [("a", 1, 1, 3), ("a", 4, 1, 1), ("b", 1, 2, 3)]
    index.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_questions_of_all_tags_are_dealt_once(spark, data_root, capsys):
    questions = spark.read.parquet(str(data_root / "sf0.001" / "questions.parquet"))
    revisions.latest_questions(questions, by_tag=True).groupBy("question_id").agg(F.max("body")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
