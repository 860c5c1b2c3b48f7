"""Distinct counts from stored sketches against exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusmill.plans import landing
from tests.compare import duck

EXACT = """
SELECT tag, kind, strftime(fetched_at, '%Y-%m') AS month, count(*), count(DISTINCT post), count(DISTINCT author) FROM (
    SELECT tag, 'question' AS kind, question_id AS post, owner.user_id AS author, fetched_at FROM questions
    UNION ALL SELECT tag, 'answer', answer_id, owner.user_id, fetched_at FROM answers) GROUP BY ALL"""


def close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.03 * exact)


def test_months_and_spans(spark, sf, tmp_path):
    path = str(tmp_path / "sketches")
    got = {(r.tag, r.kind, r.month): (r.n_rows, r.posts, r.authors) for r in landing.distinct_posts_by_month(spark, sf, path).collect()}
    want = {r[:3]: r[3:] for r in duck(sf, EXACT)}
    assert got.keys() == want.keys()
    assert all(got[k][0] == w[0] and close(got[k][1], w[1]) and close(got[k][2], w[2]) for k, w in want.items())

    span = spark.read.parquet(path).where("day between '2025-01-10' and '2025-02-20'")
    exact = duck(sf, "SELECT count(*), count(DISTINCT answer_id) FROM answers WHERE fetched_at >= '2025-01-10' AND fetched_at < '2025-02-21'")[0]
    row = landing.distinct_counts(span.where("kind = 'answer'"), "kind").first()
    assert row.n_rows == exact[0] and close(row.posts, exact[1])


def test_updates_replace_only_the_last_day(spark, sf, tmp_path):
    path = str(tmp_path / "sketches")
    landing.update_sketches(spark, sf, path)
    whole = spark.read.parquet(path).groupBy("day").agg(F.sum("n_rows")).collect()
    files = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet") if f.is_file()}
    landing.update_sketches(spark, sf, path)
    assert sorted(spark.read.parquet(path).groupBy("day").agg(F.sum("n_rows")).collect()) == sorted(whole)
    kept = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet") if f.is_file()}
    changed = {f.parent.name for f in files.items() ^ kept.items() for f in [f[0]]}
    assert changed == {f"day={max(r.day for r in whole)}"}
