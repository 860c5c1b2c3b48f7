"""Web archives: pages written as WARC files and read back, damaged files included.

Every record is a gzip member of its own. The reader checks each member (its
checksum), each record (version line, length, end) and each payload (its digest).
After a failed check it searches for the next member or version line at which all
checks hold and goes on from there. The bytes in between are logged as a gap, so
damage costs the records it touches and nothing behind them.

Executors write and read the files through Spark's own file formats, so they can
lie on any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

#: Compressed bytes after which an archive file is full.
ARCHIVE_BYTES = 16 << 20
#: A payload held by at least one in so many pages has its rows spread over all tasks. At most so many payloads are.
COMMON_SHARE = 1000
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
BREAK = b"\r\n\r\n"
CHUNK = 1 << 16

RECORD_FIELDS = [
    ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
]


class Entry(NamedTuple):
    """A record, or a gap with its ``problem``, and the bytes of the file it takes up."""

    start: int
    end: int
    problem: str | None
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


class Damaged(Exception):
    pass


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; its checksum and length hold."""
    member, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise Damaged("member is cut off")
        piece = view[at : at + CHUNK]
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            raise Damaged("member fails its check") from None
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data)


def _record(data: bytes, at: int) -> Entry:
    if not VERSION.match(data, at):
        raise Damaged("no member or version line")
    body = data.find(BREAK, at) + len(BREAK)
    if body < len(BREAK):
        raise Damaged("headers have no end")
    headers = _fields(data[at : body - len(BREAK)])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no length")
    end = body + int(length)
    if data[end : end + len(BREAK)] != BREAK:
        raise Damaged("length is wrong")
    payload, http = data[body:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(BREAK)
        http = _fields(head)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and headers.get("warc-type") != "revisit" and digest.upper() != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise Damaged("payload differs from its digest")
    return Entry(at, end + len(BREAK), None, headers, http, payload)


def salvage(data: bytes) -> Iterator[Entry]:
    """Records and gaps of an archive in the order of their bytes, which they cover without overlap.

    Records of one gzip member share the member's bytes. Empty members, such as
    the last one of a file, yield nothing.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end = _inflate(data, at)
                found = [e._replace(start=at, end=end) for e in salvage(content)]
            else:
                found = [_record(data, at)]
                end = found[0].end
        except Damaged as e:
            if lost is None:
                lost, problem = at, str(e)
            start = START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if lost is not None:
            yield Entry(lost, at, problem, {}, {}, b"")
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Entry(lost, len(data), problem, {}, {}, b"")


def _member(date: str, page_id, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = lambda page: f"<{RECORD_ID}{'' if page is None else page}>"
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + BREAK, 6, mtime=0)


def mark_revisits(spark: SparkSession, pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with the payload's ``digest`` and, for a repeated payload, the ``winner``: the largest id that has it."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    groups = pages.select("page_id", "digest", F.octet_length("html").alias("n_bytes")).groupBy("digest").agg(
        F.max("page_id").alias("winner"), F.count("*").alias("n"), F.max("n_bytes").alias("n_bytes")
    )
    repeated = cut_lineage(spark, groups.where((F.col("n") > 1) & (F.col("n_bytes") >= min_bytes)))
    # No more than COMMON_SHARE payloads can each fill that share of the pages.
    enough = pages.count() / COMMON_SHARE
    common = repeated.where(F.col("n") >= enough).select("digest", F.col("winner").alias("common_winner"))
    rare = repeated.where(F.col("n") < enough).select(F.col("digest").alias("key"), F.col("winner").alias("rare_winner"))
    spread = pages.join(F.broadcast(common), "digest", "left").withColumn(
        "key", F.when(F.col("common_winner").isNull(), F.col("digest")).otherwise(F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string")))
    )
    return spread.join(rare, "key", "left").withColumn("winner", F.coalesce("common_winner", "rare_winner")).drop("key", "common_winner", "rare_winner")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, min_bytes: int = 1000, date: str | None = None) -> None:
    """Write ``pages(page_id, url, html)`` to a new ``folder`` of archives, each repeated payload once.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id is a response and the others are revisits that refer to it. All other
    pages are responses. A null page is empty, a null URL is left out, and pages
    without an id are revisits only if an equal one has an id. Repeated rows are
    written each.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                members.append(_member(date, *row))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch([pa.array([b"".join(members)], pa.binary())], ["archive"])
                    members, size = [], 0
        if members:
            yield pa.record_batch([pa.array([b"".join(members)], pa.binary())], ["archive"])

    first = F.col("winner").isNull() | F.col("winner").eqNullSafe(F.col("page_id"))
    rows = mark_revisits(spark, pages, min_bytes).select("page_id", "url", "html", "digest", F.when(~first, F.col("winner")).alias("refers_to"))
    # The text format writes the bytes as they are, and after each archive an empty gzip member.
    end = gzip.compress(b"", mtime=0).decode("latin-1")
    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record and each gap of the archives in ``folder``, gzipped or not.

    ``archive, start, end`` say where it lies. A gap has a ``problem`` and nothing
    else; a record has ``record_type, record_id, refers_to, uri, payload_bytes,
    payload_digest`` (hex SHA-1) and, if asked for, ``payload``. Size and digest of
    a revisit are those of the payload it refers to. One task reads one archive at
    a time, so a file must fit in memory (2 GB at most).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bare = lambda uri: uri and uri.strip("<>")
        for batch in batches:
            for i in range(batch.num_rows):
                path, data, rows, size = batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), [], 0
                for e in salvage(data):
                    h = e.headers
                    if e.problem:
                        rows.append((path, e.start, e.end, e.problem, *[None] * 7))
                    else:
                        known = h.get("warc-payload-digest", "").removeprefix("sha1:")
                        revisit = h.get("warc-type") == "revisit" and len(known) == 32
                        digest = base64.b32decode(known).hex() if revisit else hashlib.sha1(e.payload).hexdigest()
                        n_bytes = int(e.http.get("content-length", 0)) if revisit else len(e.payload)
                        rows.append((path, e.start, e.end, None, h.get("warc-type"), bare(h.get("warc-record-id")), bare(h.get("warc-refers-to")), h.get("warc-target-uri"), n_bytes, digest, e.payload if payloads else None))
                        size += len(e.payload) if payloads else 200
                    if size >= ARCHIVE_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, "archive string, start long, end long, problem string, record_type string, record_id string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), RECORD_FIELDS)], [name for name, _ in RECORD_FIELDS])


def page_records(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the records that ``write_archives`` wrote."""
    page = lambda uri: F.regexp_extract(uri, f"^{RECORD_ID}(-?[0-9]+)$", 1)
    number = lambda uri: F.when(page(uri) != "", page(uri)).cast("long")
    return records.where("problem is null").select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
