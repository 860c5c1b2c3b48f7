"""Plan shape of the flagship: pushed-down filters, no Python, no cartesian product, few shuffles."""

from __future__ import annotations

import re

from corpusmill.plans import clean


def physical_plan(df) -> str:
    """The final adaptive plan, without the initial plan printed after it."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flagship_plan_at_scale(spark, data_root):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Plan as a large input would be planned: no side small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = clean.clean_tag(spark, str(data_root / "sf0.01"))
        df.collect()
        plan = physical_plan(df)
        assert "isFinalPlan=true" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "EvalPython" not in plan
    assert "Cartesian" not in plan and "NestedLoopJoin" not in plan
    assert "EqualTo(tag,python-polars)" in plan
    shuffles = len(re.findall(r"Exchange hashpartitioning", plan))
    reused = len(re.findall(r"ReusedExchange", plan))
    # Questions once (reused by both of its consumers), answers once, the
    # per-question aggregate once, the accepted-answer claims once.
    assert shuffles - reused <= 4, plan
    # No join on question_id takes raw answer rows.
    assert "SortMergeJoin [question_id" not in plan.split("ObjectHashAggregate")[-1]


def test_flagship_reads_only_needed_columns(spark, data_root):
    df = clean.clean_tag(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for unused in ["view_count", "owner", "link", "fetched_at", "answer_count"]:
        assert unused not in plan
