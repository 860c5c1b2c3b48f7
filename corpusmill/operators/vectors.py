"""Dense vectors for corpus chunks and nearest-neighbour search.

Vectors are signed feature hashes of a chunk's tokens (Weinberger et al.,
"Feature Hashing for Large Scale Multitask Learning", ICML 2009), L2
normalized, so cosine similarity approximates the cosine of the term-count
vectors. They need no model.

For search, the chunks are divided into groups around centres, and each probe
visits the groups whose centres are nearest to it. Within a group, blocks of
probes meet shares of the chunks: each pair of a block and a share is multiplied
slice by slice in one task, and only its best ``k`` chunks per probe leave the task. A
probe that visits every group gets the exact result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.hashes import xxhash64
from corpusmill.sources.tables import stored

DIMENSIONS = 256
#: Probes and chunks that meet in one task.
BLOCK_PROBES, SHARE_CHUNKS = 32_768, 20_000
#: Probes whose similarities to a share are in memory at once, and parts of a share whose best chunks tell what the top must reach.
SLICE_PROBES, LANES = 128, 64
#: Chunks from which the centres of groups are learned, at most.
SAMPLE_CHUNKS = 20_000


def hashed_vector(tokens: Column, dimensions: int = DIMENSIONS) -> Column:
    """The L2-normalized signed feature hash of a token array (all zeros for no tokens), or of a text with its tokens parted by single spaces."""

    @F.arrow_udf("array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 2_048):
            lists = texts[at : at + 2_048]
            lists = lists if pa.types.is_list(lists.type) else pc.split_pattern(lists, " ")
            words = lists.flatten().dictionary_encode()
            # Each distinct token is hashed once: to its place in the vector and the sign of what it adds there.
            places = xxhash64(words.dictionary) % dimensions
            signs = 1 - 2 * (xxhash64(pc.binary_join_element_wise(words.dictionary, "\u0000sign", "")) % 2)
            found = words.indices.to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            counts = np.bincount(rows * dimensions + places[found], signs[found], len(lists) * dimensions).reshape(-1, dimensions)
            norms = np.sqrt((counts * counts).sum(axis=1, keepdims=True))
            offsets = np.arange(len(lists) + 1, dtype="int32") * dimensions
            unit = pa.array((counts / np.where(norms > 0, norms, 1)).ravel())
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), unit, mask=lists.is_null() if lists.null_count else None))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.float64()))

    return vectors(tokens)


def is_direction(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its numbers, each finite, and not all zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    return (F.size(vector) == dimensions) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def unit_vector(vector: Column) -> Column:
    """The vector scaled to length one."""
    doubles = vector.cast("array<double>")
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda a, x: a + x * x))
    return F.zip_with(doubles, F.array_repeat(norm, F.size(vector)), lambda x, n: x / n)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_centres(chunks: DataFrame, total: int, rounds: int = 10) -> np.ndarray:
    """Centres of about the square root of ``total`` groups, by k-means on at most ``SAMPLE_CHUNKS`` chunks."""
    sample = chunks.orderBy(F.xxhash64("doc_id", "chunk_index"), "doc_id", "chunk_index").limit(SAMPLE_CHUNKS)
    points = np.array([r.vector for r in sample.select("vector").collect()])
    count = max(1, min(math.isqrt(total), SAMPLE_CHUNKS // 20))
    centres = points[:count]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def nearest_groups(centres: np.ndarray, count: int):
    """A function of vectors that gives the ``count`` groups nearest to each."""

    @F.pandas_udf("array<int>")
    def groups(vectors: pd.Series) -> pd.Series:
        nearest = []
        for at in range(0, len(vectors), 1_000):
            order = np.argsort(-(np.stack(vectors[at : at + 1_000]) @ centres.T), axis=1, kind="stable")
            nearest.extend(order[:, :count].astype("int32"))
        return pd.Series(nearest)

    return groups


def search(probes: DataFrame, chunks: DataFrame, k: int = 5, visited: float = 1.0, decimals: int = 9) -> DataFrame:
    """Top ``k`` chunks per probe by cosine, ties to the smaller document and chunk.

    ``probes(probe_id, vector)`` and ``chunks(doc_id, chunk_index, vector)`` hold
    unit vectors; returns ``probe_id, rank, doc_id, chunk_index, similarity``, the
    last rounded to ``decimals`` before ranking. ``visited`` is the share of groups
    that a probe visits: with 1 the result is exact, with less it may miss chunks.
    """
    spark = chunks.sparkSession
    probes, chunks = stored(spark, probes.select("probe_id", "vector"), "probes"), stored(spark, chunks.select("doc_id", "chunk_index", "vector"), "chunks")
    total = chunks.count()
    if visited < 1 and total:
        centres = fit_centres(chunks, total)
        probes = probes.withColumn("group", F.explode(nearest_groups(centres, math.ceil(visited * len(centres)))("vector")))
        chunks = chunks.withColumn("group", nearest_groups(centres, 1)("vector")[0])
    else:
        probes, chunks = probes.withColumn("group", F.lit(0)), chunks.withColumn("group", F.lit(0))

    # One row per group, so at most SAMPLE_CHUNKS / 20 rows are broadcast.
    parts = lambda df, size, name: df.groupBy("group").agg(F.ceil(F.count("*") / F.lit(size)).cast("int").alias(name))
    sizes = F.broadcast(parts(probes, BLOCK_PROBES, "blocks").join(parts(chunks, SHARE_CHUNKS, "shares"), "group"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n, *key: F.pmod(F.xxhash64(*key), F.col(n)).cast("int")
    # Names of their own on one side, as probes may be rows of the chunks.
    asking = probes.join(sizes, "group").select(
        "probe_id", F.col("vector").alias("probe"), F.col("group").alias("p_group"), part("blocks", "probe_id").alias("p_block"), every("shares").alias("p_share")
    )
    offered = chunks.join(sizes, "group").select(
        "doc_id", "chunk_index", "vector", "group", every("blocks").alias("block"), part("shares", "doc_id", "chunk_index").alias("share")
    )

    def best(p: pa.Table, c: pa.Table) -> pa.Table:
        names = ["probe_id", "doc_id", "chunk_index", "similarity"]
        rows = [tuple(np.array([], t) for t in ("int64", "int64", "int32", "float64"))]
        if len(p) and len(c):
            order = np.lexsort((c.column("chunk_index").to_numpy(), c.column("doc_id").to_numpy()))
            docs, places, asked = c.column("doc_id").to_numpy()[order], c.column("chunk_index").to_numpy()[order], p.column("probe_id").to_numpy()
            offered, probe = _matrix(c.column("vector"))[order], _matrix(p.column("probe"))
            # Lanes of chunks: the k-th best of their maxima is a floor that the top k reach.
            width = -(-len(docs) // LANES)
            scores = np.full((SLICE_PROBES, width * LANES), -np.inf)
            for at in range(0, len(asked), SLICE_PROBES):
                some = probe[at : at + SLICE_PROBES]
                here = scores[: len(some)]
                here[:, : len(docs)] = some @ offered.T
                floors = np.sort(here.reshape(len(some), LANES, width).max(axis=2), axis=1)[:, -k] if k <= LANES else np.full(len(some), -np.inf)
                for i, floor in enumerate(floors):
                    # Rounding may lift a score to one just above it.
                    top = np.flatnonzero(here[i, : len(docs)] >= floor - 2 * 10.0**-decimals)
                    rounded = np.round(here[i, top], decimals)
                    first = np.lexsort((top, -rounded))[:k]
                    top = top[first]
                    rows.append((np.full(len(top), asked[at + i]), docs[top], places[top], rounded[first]))
        return pa.table([np.concatenate(column) for column in zip(*rows)], names)

    pairs = asking.groupBy("p_group", "p_block", "p_share").cogroup(offered.groupBy("group", "block", "share"))
    scored = pairs.applyInArrow(best, "probe_id long, doc_id long, chunk_index int, similarity double")
    order = Window.partitionBy("probe_id").orderBy(F.desc("similarity"), "doc_id", "chunk_index")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("probe_id", F.col("rank").cast("int"), "doc_id", "chunk_index", "similarity")
    )
