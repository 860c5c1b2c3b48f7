"""Removing passages that occur earlier in the corpus, to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Comparing every position with every other would shuffle many times the corpus.
Instead each window of ``LENGTH`` bytes elects one of its k-mers, the one with the
least hash, as its anchor. Equal windows elect the same, so only texts around
equal anchors need to meet:

1. Anchors meet as hashes. Where the text around an anchor equals that of an
   earlier one, all its windows repeat and are settled. Most anchors are unique
   and settled too.
2. What is left lies at the edges of repeated passages. There the texts
   themselves meet, and sorting them (``suffix_sort``) shows which windows
   are equal.
3. The documents lose the bytes that repeated windows cover.

A common phrase would bring the texts around all its occurrences to one task.
So k-mers that anchor more than ``COMMON`` different texts are found first, and
each of their windows meets its equals by the hash of the whole window instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.suffix_sort import sort_strings
from corpusmill.sources.tables import cut_lineage

LENGTH = 100
KMER = 24
#: Bytes hashed at once, and bytes of text for each group of anchors.
SLICE, GROUP_BYTES = 1 << 20, 8 << 20
#: Different texts around one k-mer that a task may sort, and anchors that a task looks at together.
COMMON, TOGETHER = 20_000, 1 << 20

BASE = 0x9E3779B97F4A7C15
U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[U(1)], np.full(n - 1, U(base))]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class Hashes:
    """Hashes of any substring of a slice, from sums over its prefixes."""

    def __init__(self):
        self.up = _powers(BASE, SLICE + 2 * LENGTH)
        self.down = _powers(pow(BASE, -1, 1 << 64), SLICE + 2 * LENGTH)
        self.letters = _mix(np.arange(1, 257, dtype=np.uint64) * U(BASE))

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])

    def kmers(self) -> np.ndarray:
        return _mix((self.sums[KMER:] - self.sums[:-KMER]) * self.down[: len(self.sums) - KMER])


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least value of each window of ``width`` lies, the leftmost of equals; values are compared by their upper half."""
    v = values >> U(32) << U(32) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        v = np.minimum(v[:-span], v[span:])
        span *= 2
    if span < width:
        v = np.minimum(v[: len(v) - (width - span)], v[width - span :])
    return (v & U(0xFFFFFFFF)).astype(np.int64)


#: Of each anchor: its k-mer's hash and that of the text of all windows that elect it, the document, the first of these windows, their number, and the anchor's distance from it.
ANCHOR = np.dtype([("kmer", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("n", "u1"), ("off", "u1")])


def _anchors(hashes: Hashes, parts: list[tuple[int, int, bytes]], common: np.ndarray) -> np.ndarray:
    """Anchors of ``(doc, offset, bytes)``, hashed as one slice. Each window of a ``common`` k-mer has an anchor of its own, with a hash of k-mer and window for the k-mer's."""
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    sizes = np.array([len(p[2]) for p in parts])
    begins = np.cumsum(sizes) - sizes
    hashes.read(data)
    kmers = hashes.kmers()
    elected = _least_positions(kmers, LENGTH - KMER + 1)
    part = np.repeat(np.arange(len(parts)), sizes)[: len(elected)]
    inside = np.arange(len(elected)) + LENGTH <= (begins + sizes)[part]
    first = np.ones(len(elected), bool)
    first[1:] = (elected[1:] != elected[:-1]) | (part[1:] != part[:-1])
    runs = np.flatnonzero(first & inside)
    bounds = np.append(np.flatnonzero(first | ~inside), len(elected))
    n = bounds[np.searchsorted(bounds, runs, side="right")] - runs
    # Elected hashes are small ones; scattered again, they spread evenly over the groups.
    kmer = _mix(kmers[elected[runs]])
    alone = np.isin(kmer, common)
    if alone.any():
        times = np.where(alone, n, 1)
        runs = np.repeat(runs, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        kmer, n, alone = np.repeat(kmer, times), np.repeat(np.where(alone, 1, n), times), np.repeat(alone, times)
    out = np.zeros(len(runs), ANCHOR)
    out["kmer"], out["n"], out["off"] = kmer, n, elected[runs] - runs
    out["text"] = hashes.of(runs, runs + n - 1 + LENGTH) + (n * 256 + elected[runs] - runs).astype(np.uint64)
    out["kmer"][alone] = _mix(out["kmer"][alone] + out["text"][alone])
    out["doc"] = np.array([p[0] for p in parts])[part[runs]]
    out["at"] = np.array([p[1] for p in parts])[part[runs]] + runs - begins[part[runs]]
    return out


def _slices(docs: Iterator[tuple[int, bytes]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Documents in slices of bounded size; the parts of a long one overlap, so that each window lies in one."""
    parts, size = [], 0
    for doc, data in docs:
        for at in range(0, len(data) - LENGTH + 1, SLICE):
            part = data[at : at + SLICE + LENGTH - 1]
            if size + len(part) > SLICE + LENGTH:
                yield parts
                parts, size = [], 0
            parts.append((doc, at, part))
            size += len(part)
    if parts:
        yield parts


def _found(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[np.ndarray]:
    """Anchors of all documents, a bounded number at a time."""
    hashes, found = Hashes(), []
    texts = ((d, (t.as_py() or "").encode()) for batch in batches for d, t in zip(batch.column("doc").to_pylist(), batch.column("text")))
    for parts in _slices(texts):
        found.append(_anchors(hashes, parts, common))
        if sum(map(len, found)) >= TOGETHER:
            yield np.concatenate(found)
            found = []
    if found:
        yield np.concatenate(found)


def _settle(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts anchors by hashes, document and place, in that order; tells the first of each text from later ones."""
    a = a[np.lexsort((a["at"], a["doc"], a["text"], a["kmer"]))]
    first = np.ones(len(a), bool)
    first[1:] = (a["kmer"][1:] != a["kmer"][:-1]) | (a["text"][1:] != a["text"][:-1])
    return a, first


def _by_document(doc: np.ndarray, marks: np.ndarray) -> tuple[pa.Array, pa.Array]:
    order = np.argsort(doc, kind="stable")
    doc, starts = np.unique(doc[order], return_index=True)
    return pa.array(doc, pa.int64()), pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(marks[order], pa.int64()))


def _run(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A number of consecutive windows as one value."""
    return at.astype(np.int64) << 16 | n.astype(np.int64)


def _joined_runs(doc: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and runs of windows, those that follow each other as one; a run stays below 2 ** 16 windows."""
    order = np.lexsort((at, doc))
    doc, at, end = doc[order], at[order], at[order] + n[order]
    first = np.ones(len(at), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (at[1:] != end[:-1]) | (at[1:] >> 15 != at[:-1] >> 15)
    last = np.append(first[1:], True)[: len(at)]
    return doc[first], _run(at[first], end[last] - at[first])


MARKS = "doc long, repeated array<long>, edges array<long>"


def _marks(repeated: tuple[np.ndarray, np.ndarray], edges: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    tables = []
    for name, (doc, marks) in (("repeated", repeated), ("edges", edges)):
        docs, lists = _by_document(doc, marks)
        other = pa.nulls(len(docs), pa.list_(pa.int64()))
        tables.append(pa.table({"doc": docs, "repeated": lists if name == "repeated" else other, "edges": lists if name == "edges" else other}))
    return pa.concat_tables(tables)


def _group(kmer: np.ndarray, groups: int) -> np.ndarray:
    """Even shares of the range of hashes, in order."""
    return ((kmer >> U(32)) * U(groups) >> U(32)).astype(np.int64)


def common_kmers(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """All k-mers that anchor more than ``COMMON`` different texts, none that anchors less than half as many, and the number of their anchors.

    ``size`` is the number of bytes in ``docs``. Each part of the documents
    names the k-mers that reach its share of half the limit there, so what stays
    unnamed of any k-mer is less than that half.
    """
    half = COMMON / 2

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a in _found(batches, np.zeros(0, np.uint64)):
            _, first = np.unique(_mix(a["kmer"]) + a["text"], return_index=True)
            kmers, counts = np.unique(a["kmer"][first], return_counts=True)
            often = counts >= half * a["n"].sum(dtype=np.int64) / size
            yield pa.RecordBatch.from_arrays([pa.array(kmers[often].view(np.int64)), pa.array(counts[often], pa.int64())], ["kmer", "n"])

    rows = docs.mapInArrow(tally, "kmer long, n long").groupBy("kmer").agg(F.sum("n").alias("n")).where(F.col("n") > half).collect()
    return np.array([r.kmer for r in rows], np.int64).view(np.uint64), sum(r.n for r in rows)


def find_anchors(docs: DataFrame, groups: int, common: np.ndarray) -> DataFrame:
    """Anchors of the documents, packed by group. Of equal texts that a task looks at together only the first goes on as an anchor, so that a passage in a third of all documents sends little; the others are settled."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _found(batches, common):
            a, first = _settle(found)
            leader = a[np.maximum.accumulate(np.where(first, np.arange(len(a)), 0))] if len(a) else a
            later = ~first & ((a["doc"] != leader["doc"]) | (a["at"] != leader["at"]))
            settled, a = a[later], a[first]
            to = _group(a["kmer"], groups)
            own, starts = np.unique(to, return_index=True)
            rows = [(int(g), p.tobytes(), None, None) for g, p in zip(own, np.split(a, starts[1:]))]
            if len(settled):
                doc, runs = _joined_runs(settled["doc"], settled["at"], settled["n"])
                rows.append((int(doc[0] % groups), None, doc.tobytes(), runs.tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), *[pa.binary()] * 3])], ["part", "anchors", "docs", "runs"])

    return docs.mapInArrow(find, "part long, anchors binary, docs binary, runs binary")


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def match_anchors(table: pa.Table) -> pa.Table:
    """Settles the anchors of a group, and names those whose surroundings differ although their k-mers agree."""
    a, first = _settle(_joined(table.column("anchors"), ANCHOR))
    doc, runs = _joined(table.column("docs"), np.int64), _joined(table.column("runs"), np.int64)
    if len(a):
        number = np.arange(len(a))
        leader = a[np.maximum.accumulate(np.where(first, number, 0))]
        later = ~first & ((a["doc"] != leader["doc"]) | (a["at"] != leader["at"]))
        kmer = np.cumsum(np.append(True, a["kmer"][1:] != a["kmer"][:-1])) - 1
        edge = first & (np.bincount(kmer, weights=first)[kmer] > 1)
        own, repeated = _joined_runs(a["doc"][later], a["at"][later], a["n"][later])
        doc, runs = np.append(doc, own), np.append(runs, repeated)
        a = a[edge]
    return _marks((doc, runs), (a["doc"], a["at"] << 16 | a["n"].astype(np.int64) << 8 | a["off"]))


EDGE = np.dtype([("kmer", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("n", "u1"), ("off", "u1")])


def cut_edges(marked: DataFrame, groups: int) -> DataFrame:
    """Texts around the edges named in ``marked(doc, text, edges)``, packed by group."""
    weights = _powers(BASE, KMER)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Hashes().letters
        for batch in batches:
            rows, texts = [], []
            for doc, text, edges in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("edges").to_pylist()):
                data = text.as_py().encode()
                for e in edges:
                    at, n, off = e >> 16, e >> 8 & 255, e & 255
                    rows.append((0, doc, at, n, off))
                    texts.append(data[at : at + n - 1 + LENGTH])
            edges = np.array(rows, EDGE)
            kmers = np.frombuffer(b"".join(t[o : o + KMER] for t, o in zip(texts, edges["off"].tolist())), np.uint8).reshape(-1, KMER)
            edges["kmer"] = _mix(_mix((letters[kmers] * weights).sum(axis=1, dtype=np.uint64)))
            to = _group(edges["kmer"], groups)
            order = np.argsort(to, kind="stable")
            own, starts = np.unique(to[order], return_index=True)
            parts = np.split(order, starts[1:]) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array([edges[p].tobytes() for p in parts], pa.binary()), pa.array([b"".join(texts[i] for i in p) for p in parts], pa.binary())],
                ["part", "edges", "texts"],
            )

    return marked.mapInArrow(cut, "part long, edges binary, texts binary")


def match_edges(table: pa.Table) -> pa.Table:
    """Finds the windows at edges that occur earlier.

    A window is what precedes its anchor and what follows. Both sides are sorted
    once, the first read backwards; two windows with the anchor at the same
    offset are equal where both sides share prefixes of the lengths they need.
    """
    e, texts = _joined(table.column("edges"), EDGE), b"".join(table.column("texts").to_pylist())
    ends = np.cumsum(e["n"].astype(np.int64) - 1 + LENGTH)
    n, off = e["n"].astype(np.int64), e["off"].astype(np.int64)
    bounds = zip((ends - (n - 1 + LENGTH)).tolist(), (ends - (n - 1 + LENGTH) + off).tolist(), ends.tolist())
    before, after = zip(*((texts[a:b][::-1], texts[b:c]) for a, b, c in bounds))
    sides = []
    for strings in (before, after):
        order, shared = sort_strings(list(strings))
        rank = np.zeros(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sides.append((rank, shared))
    alike = lambda side, length: np.cumsum(side[1] < length)[side[0]]
    docs, starts = [], []
    for ahead in range(LENGTH - KMER + 1):  # bytes of the window before its anchor
        own = np.flatnonzero((ahead <= off) & (ahead > off - n))
        if len(own) < 2:
            continue
        left, right = alike(sides[0], ahead)[own], alike(sides[1], LENGTH - ahead)[own]
        doc, at = e["doc"][own], e["at"][own] + off[own] - ahead
        order = np.lexsort((at, doc, right, left))
        left, right, doc, at = left[order], right[order], doc[order], at[order]
        first = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
        leader = np.maximum.accumulate(np.where(first, np.arange(len(own)), 0))
        later = (doc != doc[leader]) | (at != at[leader])
        docs.append(doc[later])
        starts.append(at[later])
    none = np.zeros(0, np.int64)
    doc, at = np.concatenate([none, *docs]), np.concatenate([none, *starts])
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1))[: len(doc)])
    runs = _run(at[first], np.diff(np.append(first, len(at))))
    return _marks((doc[first], runs), (none, none))


def _covered(runs: list[int]) -> list[list[int]]:
    """Maximal byte ranges that runs of windows cover."""
    out: list[list[int]] = []
    for start, n in sorted((r >> 16, r & 0xFFFF) for r in runs):
        end = start + n - 1 + LENGTH
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def remove_bytes(marked: DataFrame) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("repeated")):
                data, digest, at, removed = (text.as_py() or "").encode(), hashlib.sha256(), 0, 0
                ranges = _covered(runs.as_py() or [])
                for start, end in ranges:
                    digest.update(data[at:start])
                    removed += end - start
                    at = end
                digest.update(data[at:])
                rows.append((len(data), removed, len(ranges), digest.hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.select("doc_id", "text", "repeated").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``docs``.

    Passages are found in the input as given, not in what is left of it. A null
    text counts as empty. Rows with one ``doc_id`` and equal texts are one
    document: neither repeats the other. Rows without ``doc_id`` take their
    text's hash as their place in the order. Other columns are ignored.
    """
    named = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc"), "doc_id", "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common, n = common_kmers(named.select("doc", "text"), size)
    groups = max(1, -(-(size + n * (LENGTH - KMER + 1) * ANCHOR.itemsize) // GROUP_BYTES))
    anchors = find_anchors(named.select("doc", "text"), groups, common)
    marks = cut_lineage(spark, anchors.groupBy("part").applyInArrow(match_anchors, MARKS))

    lists = lambda name: F.flatten(F.collect_list(name)).alias(name)
    edges = marks.where("edges is not null").groupBy(F.col("doc").alias("edge_doc")).agg(lists("edges"))
    # With the columns of the last join, so that both read one shuffle of the texts.
    around = named.join(edges, F.col("doc") == F.col("edge_doc")).select("doc", "doc_id", "text", "edges")
    found = cut_edges(around, groups).groupBy("part").applyInArrow(match_edges, MARKS)

    repeated = marks.unionByName(found).where("repeated is not null").groupBy(F.col("doc").alias("marked")).agg(lists("repeated"))
    return remove_bytes(named.join(repeated, F.col("doc") == F.col("marked"), "left"))
