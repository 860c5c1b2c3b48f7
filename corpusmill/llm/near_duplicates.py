"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators.graph import connected_components
from corpusmill.sources.tables import cut_lineage

WORDS = re.compile(r"\w+")
#: Documents that one task compares with each other, or with another such block, and about how many n-grams they have.
BLOCK = 1_024
BLOCK_GRAMS = 2_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: of those that find pairs at the threshold with the target recall, the longest rows, then the fewest bands."""
    for rows in range(most_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows)))) if threshold**rows > 1e-12 else most_hashes + 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no bands reach the target recall")


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sets of hashed word n-grams."""

    def __init__(self, n: int):
        self.n = n
        self.hashes: dict[str, int] = {}

    def _hash(self, words: list[str]) -> np.ndarray:
        if len(self.hashes) > 400_000:
            self.hashes.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.hashes]
        if new:
            # Polynomial hash of each word's bytes, all words at once.
            raw = [w.encode() for w in new]
            data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
            sizes = np.array([len(r) for r in raw])
            begins = np.cumsum(sizes) - sizes
            place = (np.arange(len(data)) - np.repeat(begins, sizes)).astype(np.uint64)
            values = np.add.reduceat(_mix(data + (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), begins)
            self.hashes.update(zip(new, values.tolist()))
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: str) -> np.ndarray:
        """Distinct n-grams, sorted. A text of fewer words is one n-gram; one without words has none."""
        words = WORDS.findall(text.lower())
        if not words:
            return np.zeros(0, np.uint64)
        h = self._hash(words)
        n = min(self.n, len(h))
        grams = np.zeros(len(h) - n + 1, np.uint64)
        for i in range(n):
            grams = _mix(grams + h[i : len(h) - n + 1 + i])
        return np.unique(grams)


def signatures(docs: DataFrame, n: int, bands: int, rows: int, seed: int = 11) -> DataFrame:
    """``(doc_id, digest, gram_set, size, bands)``: digests of each document's text and of its n-gram set, the size of that set, and a hash for each band of its MinHash signature."""
    rng = np.random.default_rng(seed)
    salts = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(n)
        for batch in batches:
            digests, keys, sizes, signed = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                grams = shingle(text)
                digests.append(hashlib.blake2b(text.encode(), digest_size=16).digest())
                # Sums of two scatterings: equal for equal sets, whatever their order.
                sizes.append(len(grams))
                keys.append(np.array([len(grams), _mix(grams).sum(), _mix(grams ^ salts[0]).sum()], np.uint64).tobytes())
                if len(grams):
                    least = np.full(len(salts), np.iinfo(np.uint64).max)
                    for at in range(0, len(grams), 4096):
                        part = grams[at : at + 4096, None] * salts
                        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(axis=0))
                    band = np.zeros(bands, np.uint64)
                    for column in least.reshape(bands, rows).T:
                        band = _mix(band + column)
                    signed.append(_mix(band + np.arange(bands, dtype=np.uint64)).view(np.int64))
                else:
                    signed.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signed, pa.list_(pa.int64()))],
                ["doc_id", "digest", "gram_set", "size", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, gram_set binary, size long, bands array<long>")


def _similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of the threshold or more."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    grams, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    cut = sizes[0].sum()
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    both = np.intersect1d(column[:cut], column[cut:])
    shared = np.zeros((len(left), len(right)), np.float32)
    place = np.full(len(grams), -1)
    place[both] = np.arange(len(both))
    for at in range(0, len(both), 4096):  # a bounded number of n-grams at a time
        sides = []
        for k, (c, r) in enumerate(zip((column[:cut], column[cut:]), rows)):
            there = (place[c] >= at) & (place[c] < at + 4096)
            m = np.zeros((len(sizes[k]), min(4096, len(both) - at)), np.float32)
            m[r[there], place[c[there]] - at] = 1
            sides.append(m)
        shared += sides[0] @ sides[1].T
    return shared >= threshold * (sizes[0][:, None] + sizes[1] - shared) - 1e-4


def _spanning(linked: np.ndarray) -> np.ndarray:
    """For each row and then each column of a table of links, the smallest row or column number that it is connected to."""
    n, m = linked.shape
    rows, columns = np.arange(n), np.arange(m) + n
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], n + m).min(axis=0, initial=n + m))
        new_rows = np.minimum(rows, np.where(linked, new_columns, n + m).min(axis=1, initial=n + m))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return np.concatenate([rows, columns])
        rows, columns = new_rows, new_columns


def _blocks(candidates: DataFrame) -> DataFrame:
    """``(component, blocks)``: how many blocks each group of ``candidates(node, component, size)`` fills."""
    return candidates.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))


def split_by_rare_grams(spark: SparkSession, texts: DataFrame, threshold: float, n: int) -> DataFrame:
    """``(node, component)``: groups of ``texts(node, component, text)`` split up so that similar texts stay together.

    Pages made from one template share bands through the template, though none
    is a copy of another. Two similar sets share at least ``threshold`` of either
    one, so the rarest n-gram that they share has that many n-grams of each set
    that are as common or more. Only n-grams ranked so low connect texts here.
    No similar pair is lost, and texts that nothing connects are left out.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Shingler(n)
        for batch in batches:
            own = [grams(t.as_py() or "").view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.list_(pa.int64()))], ["node", "component", "grams"])

    shingled = cut_lineage(spark, texts.select("node", "component", "text").mapInArrow(shingle, "node long, component long, grams array<long>"))
    held = shingled.select("node", "component", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    shared = held.groupBy("component", "gram").agg(F.count("*").alias("holders"), F.min("node").alias("first")).where("holders > 1")
    commonest = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("gram"))
    ranked = held.join(shared, ["component", "gram"]).withColumn("rank", F.row_number().over(commonest))
    links = ranked.where((F.col("rank") >= F.ceil(F.col("size") * threshold - 1e-3)) & (F.col("node") != F.col("first")))
    return connected_components(spark, links.select(F.col("node").alias("src"), F.col("first").alias("dst")).distinct())


def find_near_duplicates(
    spark: SparkSession, docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.99
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for each row of ``docs``.

    Two documents are linked when the sets of their n-grams of words have a
    Jaccard similarity of ``threshold`` or more. A class is what links connect,
    named by its smallest ``doc_id``. ``n_links`` counts the different texts that
    a document is linked to, those with its own n-gram set included; documents
    with equal texts are in one class without a link.

    Sets that share a band are candidates (``recall`` is the chance that a pair
    right at the threshold shares one). A group of candidates too large for one
    block is first split by its rare n-grams, which separates pages that share
    only a template. What is still connected is compared in full, block by block,
    so neither a popular band nor a large class gathers in one task, and no pair
    is ever written.

    Words are runs of letters, digits and underscores in lower case. Documents
    with fewer words than ``n`` are one n-gram; those without words are equal.
    Rows without ``doc_id`` are named by their text's hash.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("name"), F.col("doc_id"), "text")
    named = docs.select(F.col("name").alias("doc_id"), "text")
    signed = cut_lineage(spark, signatures(named, n, bands, rows))
    # Copies of one text first, so that a set of many different texts is counted in parts.
    texts = signed.groupBy("gram_set", "digest").agg(F.min(F.struct("doc_id", "size", "bands")).alias("least"))
    sets = texts.groupBy("gram_set").agg(F.min("least").alias("least"), F.count("*").alias("texts"))
    sets = cut_lineage(spark, sets.select("gram_set", F.col("least.doc_id").alias("rep"), "least.size", "least.bands", "texts"))

    # Each set to the smallest one of every band that it shares: a star instead of all pairs.
    keyed = sets.select("rep", F.explode("bands").alias("band"))
    first = keyed.groupBy("band").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = keyed.join(first, "band").where("rep <> first").select(F.col("rep").alias("src"), F.col("first").alias("dst")).distinct()
    by_rep = sets.groupBy(F.col("rep").alias("node")).agg(F.max("texts").alias("texts"), F.max("size").alias("size"))
    candidates = cut_lineage(spark, connected_components(spark, stars).join(by_rep, "node"))
    large = _blocks(candidates).where("blocks > 1").select("component")
    crowded = candidates.join(large, "component").select("node", "component")
    rest = split_by_rare_grams(spark, named.join(crowded, named.doc_id == crowded.node), threshold, n).join(by_rep, "node")
    candidates = cut_lineage(spark, candidates.join(large, "component", "left_anti").unionByName(rest))

    # Candidates that belong together are dealt into blocks, and every two blocks meet once.
    dealt = candidates.join(_blocks(candidates), "component").select("node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "texts")
    texts = named.join(dealt, named.doc_id == dealt.node).select("node", "component", "blocks", "block", "texts", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Shingler(n)
        for batch in batches:
            own = [grams(t.as_py() or "").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(own, pa.binary())], [*batch.schema.names[:5], "grams"])

    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, F.col("block")).alias("low"), F.greatest(b, F.col("block")).alias("high")))
    meeting = texts.mapInArrow(shingle, "node long, component long, blocks int, block int, texts long, grams binary").select("node", "component", "block", "texts", "grams", F.explode(every).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        ids, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        ids, at = np.unique(ids, return_index=True)  # a repeated row is one document
        texts = table.column("texts").to_numpy()[at]
        grams = [np.frombuffer(table.column("grams")[int(i)].as_py(), np.uint64) for i in at]
        side = block[at] == block.min()
        sides = [np.flatnonzero(side), np.flatnonzero(~side)]
        alone = not len(sides[1]) and table.column("pair")[0].as_py()["low"] == table.column("pair")[0].as_py()["high"]
        if alone:
            sides[1] = sides[0]
        linked = _similar([grams[i] for i in sides[0]], [grams[i] for i in sides[1]], threshold) if len(sides[1]) else np.zeros((len(sides[0]), 0), bool)
        if alone:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[sides[0]] += linked @ texts[sides[1]]
        if not alone:
            links[sides[1]] += texts[sides[0]] @ linked
        both = np.concatenate(sides)
        if alone:
            np.fill_diagonal(linked, True)
        to = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(to, both, both[_spanning(linked)])
        return pa.table({"node": pa.array(ids), "joined": pa.array(ids[to]), "links": pa.array(links)})

    compared = cut_lineage(spark, meeting.groupBy("component", "pair").applyInArrow(compare, "node long, joined long, links long"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    joined = compared.where("node <> joined").select(F.col("node").alias("src"), F.col("joined").alias("dst")).distinct()
    classes = connected_components(spark, joined).withColumnRenamed("node", "member")

    of_set = (
        sets.select("gram_set", "rep", "texts").join(links, F.col("rep") == F.col("node"), "left").join(classes, F.col("rep") == F.col("member"), "left")
        .select("gram_set", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("texts") - 1).cast("long").alias("n_links"))
    )
    return signed.join(of_set, "gram_set").select("doc_id", "class_id", "n_links")
