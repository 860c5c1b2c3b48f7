"""Exact nearest neighbours by inner product: a Voronoi join.

Pivots cut the space into cells. Summaries of the cells bound how well any
vector of a cell can score against any query of a group, and which score every
query reaches in any case; a cell goes only to the groups that it can serve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

PIVOTS = 64
#: Queries and vectors that meet in one task.
GROUP_QUERIES, CHUNK_VECTORS = 2_048, 50_000
#: Distances that a pivot's summary holds at most. With fewer the bounds are looser and still hold.
CLOSEST = 1_000


def scaled_vectors(table: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``(vec_id, x)``: whole components floor(scale * value). Rows without id, and vectors that are null, empty or hold null or non-finite values, take no part."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)
    return table.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("x"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact whole inner products: in floating point where every sum stays exact, else in 64-bit integers."""
    largest = max(np.abs(q).max(initial=0), 1) * max(np.abs(x).max(initial=0), 1) * q.shape[1]
    return (q @ x.T).astype(np.int64) if largest < 2**53 else q.astype(np.int64) @ x.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores, ties to the smaller id. Columns must be in order of id."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def plan_groups(pivots: np.ndarray, cells: dict[int, tuple], queries: dict[int, tuple], needed: int) -> dict[int, list[int]]:
    """Which query groups each data cell must reach; groups are named by their first cell.

    cells: per pivot, distances from it to its closest vectors, and to the
    farthest. queries: per pivot, number, farthest distance and greatest length. ``needed``
    vectors are sure to hold a query's best ones beside its own rows.
    """
    groups, size = {}, 0
    for c in sorted(queries):  # neighbouring small cells share a group
        if not groups or size + queries[c][0] > GROUP_QUERIES:
            name, size = c, 0
            groups[name] = []
        groups[name].append(c)
        size += queries[c][0]
    reach, lengths = {j: [] for j in cells}, np.linalg.norm(pivots, axis=1)
    for name, members in groups.items():
        for j, (_, far) in cells.items():
            for i in members:
                _, spread, longest = queries[i]
                near = lambda c: pivots[i] @ pivots[c] - spread * lengths[c]
                sure = sorted((near(c) - longest * d for c, (close, _) in cells.items() for d in close), reverse=True)
                sure = sure[needed - 1] if len(sure) >= needed else -np.inf
                if pivots[i] @ pivots[j] + spread * lengths[j] + longest * far >= sure - 1e-6 * (1 + abs(sure)):
                    reach[j].append(name)
                    break
    return reach | {"groups": groups}


def top_k(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors(vec_id, x)`` that is a query, the k other ids with the highest inner product.

    Ties go to the smaller id; a query with fewer than k others gets them all.
    Shorter vectors count as filled up with zeros. Repeated rows are candidates
    each, and a repeated query is answered once.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 1
    filled = vectors.select("vec_id", F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x"))).alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    pivots = np.array([r.x for r in filled.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]).reshape(-1, width)

    def assign(batches):
        for batch in batches:
            x = _matrix(pa.chunked_array([batch.column("x")]))
            squares = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            cell = squares.argmin(axis=1)
            away = np.linalg.norm(x - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away), pa.array(np.linalg.norm(x, axis=1))], [*batch.schema.names, "cell", "away", "length"])

    dealt = cut_lineage(spark, filled.mapInArrow(assign, "vec_id long, x array<double>, asks boolean, cell long, away double, length double"))
    # One row for each pivot: PIVOTS rows at most.
    # So many of a query's best rows may be its own, if ids repeat.
    own = dealt.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1
    closest = dealt.withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("away"))).where(F.col("n") <= min(k + own, CLOSEST))
    close = {r.cell: r.close for r in closest.groupBy("cell").agg(F.collect_list("away").alias("close")).collect()}
    totals = {r.cell: r for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("far")).collect()}
    asked = {r.cell: (r.n, r.far, r.longest) for r in dealt.where("asks").groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("far"), F.max("length").alias("longest")).collect()}
    reach = plan_groups(pivots, {c: (close[c], r.far) for c, r in totals.items()}, asked, k + own)
    groups = reach.pop("groups")
    group_of = {c: name for name, members in groups.items() for c in members}
    blocks = {name: max(1, -(-sum(asked[c][0] for c in members) // GROUP_QUERIES)) for name, members in groups.items()}
    chunks = {name: max(1, -(-sum(totals[c].n for c, to in reach.items() if name in to) // CHUNK_VECTORS)) for name in groups}

    plan = spark.createDataFrame([(c, name, blocks[name], chunks[name]) for c, to in reach.items() for name in to], "cell long, part long, blocks int, chunks int")
    own = spark.createDataFrame([(c, name, blocks[name], chunks[name]) for c, name in group_of.items()], "cell long, part long, blocks int, chunks int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt_to = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    data = dealt.join(F.broadcast(plan), "cell").select("vec_id", "x", "part", spread("blocks").alias("block"), dealt_to("chunks").alias("chunk"))
    queries = dealt.where("asks").join(F.broadcast(own), "cell").select(
        F.col("vec_id").alias("query_id"), F.col("x").alias("q"), F.col("part").alias("q_part"), dealt_to("blocks").alias("q_block"), spread("chunks").alias("q_chunk")
    )

    def solve(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(offered):
            offered = offered.sort_by("vec_id")
            ids, q_ids, q = offered.column("vec_id").to_numpy(), asking.column("query_id").to_numpy(), _matrix(asking.column("q"))
            x = _matrix(offered.column("x"))
            for at in range(0, len(ids), 4096):
                scores, there = _products(q, x[at : at + 4096]), ids[at : at + 4096]
                scores[q_ids[:, None] == there] = np.iinfo(np.int64).min + 1
                best = _best(scores, there, k)
                rows = np.repeat(q_ids, best.shape[1]), there[best].ravel(), np.take_along_axis(scores, best, 1).ravel()
                found.append(pa.table(list(map(pa.array, rows)), ["query_id", "vec_id", "score"]))
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        every = pa.concat_tables([empty, *found])
        return every.filter(pa.compute.not_equal(every.column("query_id"), every.column("vec_id")))

    key = ["part", "block", "chunk"]
    asking = queries.dropDuplicates(["query_id", "q_part", "q_block", "q_chunk"]).groupBy(*(f"q_{k}" for k in key))
    found = asking.cogroup(data.groupBy(*key)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
