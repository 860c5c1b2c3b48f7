"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

#: Rates above this are drawn as sums of equal smaller ones, whose probabilities stay far from underflow.
RATE_STEP = 8.0
#: Sources whose probabilities may be sent to every executor, half a kilobyte each.
BROADCAST_SOURCES = 20_000
#: Inversion stops here; more repetitions at RATE_STEP have a chance below 1e-17.
MOST = 48


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / F.lit(float(1 << 52))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5) -> DataFrame:
    """``(source, rate)``: mean repetitions that bring each source's share of characters to its weight, total unchanged.

    ``weights(source, weight)`` need not sum to 1; sources it lacks get weight 0.
    Without it a source weighs its size to the power ``exponent``, which lifts
    small sources and keeps the order of sizes.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        w = weights.groupBy(F.col("source").alias("weighted_source")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(w, F.col("source").eqNullSafe(F.col("weighted_source")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total["weight"] or 1))
    return weighed.select("source", (share * F.lit(float(total["size"] or 0)) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated a Poisson number of times, in a global random order; columns unchanged.

    A row's count inverts the Poisson distribution with its source's rate at a
    number hashed from the seed, ``doc_id`` and text, so a repeated task draws
    the same. Equal rows draw alike. A null source is a source of its own, and
    a null text has no characters.
    """
    rates = cut_lineage(docs.sparkSession, repetition_rates(docs, weights, exponent))
    steps = F.greatest(F.lit(1), F.ceil(F.col("rate") / RATE_STEP)).cast("int")
    step_rate = F.col("rate") / steps
    # Probabilities of 0, 1, 2, ... repetitions, added up.
    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST)),
        F.struct(F.exp(-step_rate).alias("p"), F.array(F.exp(-step_rate)).alias("sums")),
        lambda s, k: F.struct(
            (s["p"] * F.col("step_rate") / k).alias("p"),
            F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * F.col("step_rate") / k)).alias("sums"),
        ),
    )
    table = rates.withColumn("step_rate", step_rate).select(F.col("source").alias("mixed_source"), F.struct(steps.alias("steps"), state["sums"].alias("sums")).alias("poisson"))

    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own_source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    joined = rows.join(table, F.col("own_source").eqNullSafe(F.col("mixed_source")))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("poisson.steps")),
        F.lit(0),
        lambda n, i: n + F.size(F.filter(F.col("poisson.sums"), lambda p: p <= _uniform(F.col("draw"), i))),
    )
    copies = joined.withColumn("n", count).where("n > 0").select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = copies.select("row", F.xxhash64("draw", "copy", F.lit("place")).alias("place"))
    return place.repartition("place").sortWithinPartitions("place").select("row.*")
