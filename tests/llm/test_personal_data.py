"""Base spans against the plain patterns, and what the labelers add."""

from __future__ import annotations

import hashlib
import re

from corpusmill.llm.personal_data import admitted, base_spans, find_personal_data
from tests.llm.rows import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made-up contact data, none of it real.
TEXTS = [
    None, "", "mail a.b@c.example.com, x@y, a@b.c_d@e.f and z@@q.w.", "1.2.3.4.5.6.7.8 and 999.1.1.1 and 0001.2.3.255", "card 4242 4242 4242 4242 or 4242-4242-4242-4243",
    "+1 (555) 010-9999, +12, +49 30 123456789012345 +1 (2) 3", "\xe9\U0001f600 me@example.org 10.0.0.1", "a" * 20_000 + " " + "1" * 20_000 + " " + "@" * 5_000 + "+1 " * 3_000,
    "phone (212) 555-0134 and mail joe [at] example [dot] com", "call 212-555-0176 now", "tel 212-555-0188 or +1 212-555-0188, mail a@example.com",
]


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def expected(text):
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15,
            }[kind]:
                yield m.start(), order, kind, m.end()


def test_base_spans(spark, sf):
    made = documents(spark, [t for t in TEXTS if len(t or "") < 10_000])
    for docs in (made, spark.read.parquet(f"{sf}/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        got = find_personal_data(spark, docs).collect()
        assert len(got) == len(texts)
        for r in got:
            want = sorted(expected(texts[r.doc_id]))
            written = [f"{k}:{s}:{e}" for s, _, k, e in want]
            assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest(), texts[r.doc_id][:200]
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w[2] == k for w in want) for k in PATTERNS]
            assert set(written) <= set(r.spans.split(",")) or not written


def test_labelers_add_spans(spark):
    rows = find_personal_data(spark, documents(spark, TEXTS * 5)).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[8] == "phone:6:20,email:30:56" and spans[9] == "phone:5:17"
    assert find_personal_data(spark, documents(spark, [])).count() == 0
    assert admitted([]) == []


def test_long_runs_take_linear_time():
    assert base_spans("a" * 3_000_000 + "@" + "1" * 100_000 + "." * 10) == []
