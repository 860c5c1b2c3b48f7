"""Exact percentiles per group without gathering a group in one task.

Spark's exact ``percentile`` keeps a value-to-count map per group, so a group
holding a third of all rows ends up in one task's memory. Here an approximate
sketch (``percentile_approx``, Greenwald-Khanna, merged partially before the
shuffle) brackets each wanted rank between two values; a second pass counts
the rows below the bracket and ranks only the rows inside it. The bracket
holds about ``6 n / accuracy`` rows per group and percentile, so raising
``accuracy`` keeps it small as data grows.

A group of at most ``accuracy`` rows is its own bracket. Above that the
sketch's margin of ``3 n / accuracy`` ranks also covers the one-rank gap
between the sketch's ranks and the interpolation position.

Percentiles interpolate linearly between closest ranks: position
``1 + p (n - 1)`` in the ascending values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -(2**63)
HIGHEST = 2**63 - 1


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group: ``count`` as ``n`` and one DOUBLE column per percentile."""
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    values = df.select(F.col(group).alias("_g"), F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())

    sketch = values.groupBy("_g").agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_q"),
    )
    k = len(probs)
    brackets = sketch.select(
        "_g",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        F.when(F.col("n") > accuracy, F.col("_q")[i]).otherwise(F.lit(LOWEST)).alias("lo"),
                        F.when(F.col("n") > accuracy, F.col("_q")[k + i]).otherwise(F.lit(HIGHEST)).alias("hi"),
                        (F.lit(1.0) + F.lit(p) * (F.col("n") - 1)).alias("pos"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("b"),
    ).select("_g", "n", "b.*")

    # Equal values are counted before anything is ranked, so that many ties stay one row.
    counted = values.groupBy("_g", "_v").agg(F.count("*").alias("c"))
    joined = counted.join(brackets, "_g")
    below = joined.groupBy("_g", "i").agg(F.sum(F.when(F.col("_v") < F.col("lo"), F.col("c")).otherwise(0)).alias("below"))
    inside = joined.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    ranked = inside.join(below, ["_g", "i"]).withColumn("last", F.col("below") + F.sum("c").over(Window.partitionBy("_g", "i").orderBy("_v")))
    at = lambda rank: F.max(F.when((F.col("last") - F.col("c") < rank) & (rank <= F.col("last")), F.col("_v")))
    hits = ranked.groupBy("_g", "i").agg(at(F.floor("pos")).alias("v1"), at(F.ceil("pos")).alias("v2"))
    # Every bracket must yield its ranks; a miss fails loudly instead of giving null.
    picked = brackets.select("_g", "i", "pos").join(hits, ["_g", "i"], "left")
    ok = F.col("v1").isNotNull() & F.col("v2").isNotNull()
    result = picked.select(
        "_g",
        "i",
        F.when(ok, F.col("v1") + (F.col("pos") - F.floor("pos")) * (F.col("v2") - F.col("v1"))).otherwise(
            F.raise_error(F.lit("percentile bracket missed its rank; raise accuracy"))
        ).cast("double").alias("value"),
    )
    wide = result.groupBy("_g").pivot("i", list(range(k))).agg(F.first("value"))
    out = sketch.select("_g", "n").join(wide, "_g", "left")
    return out.select(
        F.col("_g").alias(group), "n", *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )


def approx_percentiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact count and approximate percentiles with rank error about n / accuracy."""
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q")
    )
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
