"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate DataFrame joins and aggregations. Each iteration's result is
checkpointed to the shared checkpoint folder, so the plan stays short and a
lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

#: Nodes that hold more than one in this many edges are hubs, so there are never more hubs than this.
HUBS = 10_000


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(both)).distinct()


def _symmetric(pairs: DataFrame) -> DataFrame:
    return _undirected(pairs.select(F.col("x").alias("src"), F.col("y").alias("dst")))


def _fingerprint(e: DataFrame) -> tuple[int, ...]:
    """Number of distinct edges, and two hashes that change with any of them."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("a", "b", F.lit(1)))).first())


def _with_least(e: DataFrame, least: DataFrame, hub_degree: float) -> DataFrame:
    """Edges with the column ``m`` that ``least(a, m, degree)`` has for their node ``a``.

    The few hubs are sent to every task, so their edges stay where they are. Only
    the other edges are shuffled to their nodes.
    """
    hubs = least.where(F.col("degree") > hub_degree).select("a", "m")
    others = least.where(F.col("degree") <= hub_degree).select("a", "m")
    of_hubs = e.join(F.broadcast(hubs), "a")
    of_others = e.join(F.broadcast(hubs.select("a")), "a", "left_anti").join(others, "a")
    return of_hubs.unionByName(of_others)


def _large_star(e: DataFrame, hub_degree: float) -> DataFrame:
    """Link every larger neighbor of a node to the smallest node of its neighborhood."""
    mins = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("degree"))
    return _symmetric(_with_least(e.where(F.col("b") > F.col("a")), mins, hub_degree).select(F.col("b").alias("x"), F.col("m").alias("y")))


def _small_star(e: DataFrame, hub_degree: float) -> DataFrame:
    """Link a node and its smaller neighbors to the smallest of them."""
    low = e.where(F.col("b") < F.col("a"))
    mins = low.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("degree"))
    linked = _with_least(low, mins, hub_degree).select(F.col("b").alias("x"), F.col("m").alias("y"))
    own = mins.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return _symmetric(linked.unionByName(own))


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: each node of ``edges(src, dst)`` with the smallest node id of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which reach
    a forest of stars centered on each component's smallest node in a
    logarithmic number of rounds. The neighbors of a high-degree node are never
    gathered: its minimum is aggregated in parts and sent to where its edges are.
    """
    e = cut_lineage(spark, _undirected(edges))
    before = _fingerprint(e)
    hub_degree = before[0] / HUBS  # no step adds edges, so this bounds the hubs of every round
    for _ in range(max_rounds):
        e = cut_lineage(spark, _large_star(e, hub_degree))
        e = cut_lineage(spark, _small_star(e, hub_degree))
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    centers = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
    return centers.select(F.col("a").alias("node"), "component")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> DataFrame:
    """``(node, rank)`` of the directed graph ``edges(src, dst)``; ranks sum to 1.

    Power iteration of ``rank(v) = (1 - d) / N + d * (sum over u->v of
    rank(u) / out(u) + dangling / N)``, where ``dangling`` is the rank held by
    nodes without out-edges. Stops when the largest change of any rank is below
    ``tolerance`` times that rank. Only two numbers per iteration (the
    dangling mass and the largest change) reach the driver.
    """
    e = cut_lineage(spark, edges.select("src", "dst").distinct())
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    out_deg = e.groupBy("src").agg(F.count("*").alias("out"))
    links = cut_lineage(spark, e.join(out_deg, "src"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = cut_lineage(
        spark,
        nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.lit(1.0 / n).alias("rank"), F.col("out").isNull().alias("dangling")
        ),
    )
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(links, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") / F.col("out")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node", "dangling", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "dangling", "old", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        new = cut_lineage(spark, new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks = new.select("node", "rank", "dangling")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_iterations} iterations")
    return ranks.select("node", "rank")
