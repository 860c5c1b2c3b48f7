"""Archives written and read back, and read again after damage made up for the tests."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random

import pytest

from corpusmill.llm import warc

PAGES = "page_id long, url string, html string, start string"
BIG = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 40  # a page that shows an archive's text

ODD_PAGES = [
    (1, "http://a.example/x y\r\nWARC-Type: no", "x" * 1000, "extra"),
    (2, None, "x" * 1000, None),
    (3, "http://b.example/", "x" * 1000, None),
    (4, "http://b.example/", "x" * 999, None),
    (5, "http://b.example/", "x" * 999, None),
    (6, "http://c.example/é", "é" * 500, None),
    (7, "", "é" * 500, None),
    (8, "http://d.example/", None, None),
    (9, "http://d.example/", "", None),
    (10, "http://d.example/", BIG, None),
    (10, "http://d.example/", BIG, None),
    (-11, "http://d.example/", BIG + "\x1f\u008b\b\0", None),
    (None, "http://e.example/", "z" * 2000, None),
    (None, "http://e.example/", "x" * 1000, None),
]


def expected(pages):
    last = {}
    for page_id, _, html, *_ in pages:
        if html and len(html.encode()) >= 1000 and page_id is not None:
            last[html] = max(page_id, last.get(html, page_id))
    for page_id, _, html, *_ in pages:
        payload, winner = (html or "").encode(), last.get(html)
        again = winner is not None and winner != page_id
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", winner if again else None


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("pages", [ODD_PAGES, []])
def test_pages_come_back(spark, scratch_dir, pages):
    warc.write_archives(spark, spark.createDataFrame(pages, PAGES), f"{scratch_dir}/w")
    records = warc.read_archives(spark, f"{scratch_dir}/w")
    assert in_order(warc.page_records(records).collect()) == in_order(expected(pages))
    assert records.where("problem is not null").count() == 0
    texts = {h.encode() for _, _, h, _ in pages if h} | {b""}
    assert {bytes(r.payload) for r in records.collect()} <= texts


def test_tables_come_back(spark, scratch_dir, sf):
    pages = spark.read.parquet(f"{sf}/pages.parquet")
    pages = pages.unionByName(pages.selectExpr("page_id + 100000 page_id", "url", "html"))
    warc.write_archives(spark, pages, f"{scratch_dir}/w")
    got = warc.page_records(warc.read_archives(spark, f"{scratch_dir}/w", payloads=False)).collect()
    assert in_order(got) == in_order(expected(pages.select("page_id", "url", "html").collect()))


def archive(n=30):
    """Members of a made-up archive, and the id of each one's record."""
    rng = random.Random(3)
    pages = [(i, "http://a.example/", "".join(rng.choices("abc<>\r\n", k=rng.randrange(3000)))) for i in range(n)]
    return [warc._member("2025-01-01T00:00:00Z", i, url, html, hashlib.sha1(html.encode()).hexdigest(), None) for i, url, html in pages]


def ids(entries):
    return [int(e.headers["warc-record-id"].strip("<>").split(":")[-1]) for e in entries if not e.problem]


@pytest.mark.parametrize("zipped", [True, False])
def test_damage_costs_only_the_records_it_touches(zipped):
    members = archive()
    parts = members if zipped else [gzip.decompress(m) for m in members]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    whole, rng = b"".join(parts), random.Random(4)
    for _ in range(60):
        kind, at, size = rng.choice(["noise", "cut", "extra"]), rng.randrange(len(whole)), rng.randrange(1, 4000)
        size = min(size, len(whole) - at)
        noise = rng.randbytes(size)
        damaged = whole[:at] + (noise + whole[at + size :] if kind == "noise" else whole[at + size :] if kind == "cut" else noise + whole[at:])
        hit = {i for i in range(len(parts)) if starts[i] < at + (size if kind != "extra" else 0) and at < starts[i + 1]}
        if kind == "extra":
            hit = {i for i in range(len(parts)) if starts[i] < at < starts[i + 1]}
        entries = list(warc.salvage(damaged))
        assert set(range(len(parts))) - hit <= set(ids(entries))
        assert len(set(ids(entries))) == len(ids(entries))
        assert [e.start for e in entries] == [0, *[e.end for e in entries[:-1]]] and entries[-1].end == len(damaged)


def test_gaps_name_their_bytes(spark, scratch_dir):
    members = archive(5)
    broken = members[0] + members[1][:-6] + members[2] + b"rubbish" + members[3] + members[4][:50]
    (open(f"{scratch_dir}/a.warc.gz", "wb")).write(broken)
    rows = warc.read_archives(spark, scratch_dir).orderBy("start").collect()
    a, b, c, d = len(members[0]), len(members[1]) - 6, len(members[2]), len(members[3])
    assert [(r.start, r.end) for r in rows if r.problem] == [(a, a + b), (a + b + c, a + b + c + 7), (a + b + c + 7 + d, len(broken))]
    assert [r.record_id for r in rows if not r.problem] == ["urn:page:0", "urn:page:2", "urn:page:3"]


def test_changed_payload_fails_its_digest():
    plain = b"".join(map(gzip.decompress, archive(3)))
    page = plain.index(b"a", plain.index(b"\r\n\r\nHTTP", plain.index(b"page:1>")) + 150)
    changed = plain[:page] + b"b" + plain[page + 1 :]
    assert ids(warc.salvage(changed)) == [0, 2]
    assert [e.problem for e in warc.salvage(changed) if e.problem] == ["payload differs from its digest"]


def test_one_member_for_the_whole_file(spark, scratch_dir):
    plain = b"".join(map(gzip.decompress, archive(4)))
    assert ids(warc.salvage(gzip.compress(plain))) == [0, 1, 2, 3]


def test_files_are_ordinary_gzip(spark, scratch_dir):
    warc.write_archives(spark, spark.createDataFrame(ODD_PAGES, PAGES).coalesce(1), f"{scratch_dir}/w")
    for path in glob.glob(f"{scratch_dir}/w/part-*"):
        assert gzip.open(path).read().startswith(b"WARC/1.1\r\nWARC-Type: ")
