"""Exact percentiles against a brute-force computation, including large groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpusmill.operators.quantiles import exact_percentiles


def brute(values, p):
    v = sorted(values)
    pos = 1 + p * (len(v) - 1)
    lo = int(pos)
    frac = pos - lo
    hi = min(lo + 1, len(v)) if frac > 0 else lo
    return v[lo - 1] + frac * (v[hi - 1] - v[lo - 1])


def test_exact_percentiles_small_and_large_groups(spark):
    rng = random.Random(7)
    groups = {"tiny": [5], "two": [1, 9], "ties": [3] * 50 + [4] * 7, "neg": [rng.randint(-50, 50) for _ in range(31)]}
    # A group larger than the accuracy, so the sketch bracket is used.
    groups["big"] = [rng.randint(0, 10**6) for _ in range(3000)]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v bigint")
    out = exact_percentiles(df, "g", "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=500).collect()
    got = {r["g"]: r for r in out}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert abs(got[g][name] - brute(vs, p)) < 1e-9, (g, name)


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([("a", None), ("a", 1), ("a", 3)], "g string, v bigint")
    r = exact_percentiles(df, "g", "v", [0.5], ["m"]).collect()[0]
    assert r["n"] == 2 and r["m"] == 2.0
    assert F is not None
