"""Exact deduplication against a minimal perfect hash of known digests.

The index has one slot for each distinct digest and nothing else. A slot holds
the whole digest and where the winner is. A digest's bucket names a
displacement, and digest and displacement give the slot, so a lookup is two
equi-joins on small integers. Any digest leads to some slot; only the comparison
of the whole digest tells members from others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

PRIME = (1 << 31) - 1
SHARD_KEYS = 20_000
SHARD_BUCKETS = 8_192
WHITE_SPACE = " \t\n\x0b\f\r"


def _lane(digest: Column, k: int) -> Column:
    """31 bits of the digest."""
    return F.conv(F.hex(F.substring(digest, 4 * k + 1, 4)), 16, 10).cast("long").bitwiseAND(F.lit(PRIME))


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, n_chars)``: SHA-256 of the text without ASCII white space; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"), F.length(text).alias("n_chars"))


def winners(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, group_size)``: of equal texts the longest original, then the smallest id."""
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id")))
    return digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select("digest", F.col("best.doc_id").alias("keep_id"), "group_size")


def displace(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement and slot of each key, so that n keys fill n slots.

    Buckets with several keys, largest first, search the displacement that puts
    all their keys on free slots. A lone key takes any free slot, written as a
    negative displacement.
    """
    n = len(lanes)
    a, b, bucket = lanes[:, 0], lanes[:, 1], lanes[:, 2] % SHARD_BUCKETS
    by_bucket = np.argsort(bucket, kind="stable")
    keys = np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1)
    taken, moved, slot = np.zeros(n, bool), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for own in sorted((k for k in keys if len(k) > 1), key=len, reverse=True):
        for first in range(0, PRIME, 256):
            tries = np.arange(first, first + 256)
            at = (a[own, None] + tries * b[own, None]) % PRIME % n
            ordered = np.sort(at, axis=0)
            good = ~taken[at].any(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if good.any():
                k = int(np.argmax(good))
                moved[own], slot[own] = tries[k], at[:, k]
                taken[at[:, k]] = True
                break
    alone = np.array([k[0] for k in keys if len(k) == 1], np.int64)
    slot[alone] = np.flatnonzero(~taken)[: len(alone)]
    moved[alone] = -slot[alone] - 1
    return moved, slot


def build_index(spark: SparkSession, history: DataFrame) -> tuple[DataFrame, int]:
    """One row per distinct digest of ``history(doc_id, digest, n_chars)`` with its place, and the number of shards.

    Shards are cut by digest bits and hold about ``SHARD_KEYS`` keys however
    large the history is; each is built by one task.
    """
    known = cut_lineage(spark, winners(history))
    shards = max(1, math.ceil(known.count() / SHARD_KEYS))

    def place(table: pa.Table) -> pa.Table:
        digests = b"".join(table.column("digest").to_pylist())
        lanes = np.frombuffer(digests, ">u4").reshape(-1, 8).astype(np.int64) & PRIME
        moved, slot = displace(lanes)
        for name, values in (("bucket", lanes[:, 2] % SHARD_BUCKETS), ("displacement", moved), ("slot", slot), ("n_slots", np.full(len(slot), len(slot)))):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    keyed = known.withColumn("shard", _lane(F.col("digest"), 3) % shards)
    schema = "digest binary, keep_id long, group_size long, shard long, bucket long, displacement long, slot long, n_slots long"
    return cut_lineage(spark, keyed.groupBy("shard").applyInArrow(place, schema)), shards


def find_repeats(spark: SparkSession, docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    ``history`` holds earlier documents (default: ``docs`` itself). A document
    whose text is among them is kept only if it is the winner; documents with
    new texts are grouped among themselves. ``group_size`` counts the equal
    texts in the history, or among the new ones.

    Texts are equal when they are without ASCII white space; null is empty. Rows
    with one ``doc_id`` and equal texts are one document and stay or go together.
    """
    digests = cut_lineage(spark, text_digests(docs))
    index, shards = build_index(spark, digests if history is None else text_digests(history))
    buckets = index.select("shard", "bucket", "displacement", "n_slots").distinct()
    slots = index.select("shard", "slot", F.col("digest").alias("slot_digest"), "keep_id", "group_size")

    digest = F.col("digest")
    jump = F.when(F.col("displacement") < 0, -F.col("displacement") - 1).otherwise(
        (_lane(digest, 0) + F.col("displacement") * _lane(digest, 1)) % PRIME % F.col("n_slots")
    )
    looked_up = (
        digests.withColumn("shard", _lane(digest, 3) % shards).withColumn("bucket", _lane(digest, 2) % SHARD_BUCKETS)
        .join(buckets, ["shard", "bucket"], "left").withColumn("slot", jump)
        .join(slots, ["shard", "slot"], "left")
        .withColumn("known", F.coalesce(F.col("slot_digest") == digest, F.lit(False)))
    )
    looked_up = cut_lineage(spark, looked_up.select("doc_id", "digest", "n_chars", "keep_id", "group_size", "known"))
    new = looked_up.where("not known").select("doc_id", "digest", "n_chars")
    judged = looked_up.where("known").select("doc_id", "digest", "keep_id", "group_size").unionByName(
        new.join(winners(new), "digest").select("doc_id", "digest", "keep_id", "group_size")
    )
    return judged.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
