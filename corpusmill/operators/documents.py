"""Choosing answers and shaping documents.

The chosen answer of a question is the one whose id equals the question's
``accepted_answer_id``, else the highest score (nulls last), ties to the lowest
``answer_id``.

The choice never joins every answer to its question. One question may hold a
large share of all answers, and a join or window keyed on ``question_id`` would
funnel them into one task. Instead the accepted answer is found by a lookup
keyed on ``answer_id``, which is not skewed, and everything per question is a
partial aggregation that collapses a hot question on the map side before the
shuffle. The question row meets the result on ``question_id``, where both
sides hold at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.schemas import DOCUMENT_COLUMNS


def answer_choices(latest_q: DataFrame, latest_a: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per question: its best scored answer and the answers claimed as its accepted one.

    Latest answers meet the question ids that claim them as accepted on
    ``answer_id`` (the answers side keeps the partitioning of its revision
    pick; only the small claims side moves). One aggregation per question then
    yields the best scored answer (``max`` over score, then lowest id) and the
    claimed answers that really belong to the question. Both parts aggregate
    partially before the shuffle, so a question with a huge number of answers
    is collapsed on the map side.
    """
    scope = list(scope)
    claims = (
        latest_q.where(F.col("accepted_answer_id").isNotNull())
        .groupBy(*scope, "accepted_answer_id")
        .agg(F.collect_set("question_id").alias("_claimed_by"))
        .select(*[F.col(c).alias(f"_c_{c}") for c in scope], "accepted_answer_id", "_claimed_by")
    )
    cond = latest_a["answer_id"] == claims["accepted_answer_id"]
    for c in scope:
        cond = cond & (latest_a[c] == claims[f"_c_{c}"])
    flagged = latest_a.join(claims, cond, "left")
    claimed = F.coalesce(F.array_contains("_claimed_by", F.col("question_id")), F.lit(False))
    return flagged.groupBy(*scope, "question_id").agg(
        F.max(F.struct("score", (-F.col("answer_id")).alias("neg_id"), "answer_id", "body")).alias("_best"),
        F.collect_list(F.when(claimed, F.struct("answer_id", "body", "score"))).alias("_accepted"),
    )


def chosen_answers(
    latest_q: DataFrame,
    latest_a: DataFrame,
    keep_unanswered: bool = False,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Question rows with their chosen answer.

    Adds ``answer_id``, ``response_body``, ``answer_score`` and
    ``by_acceptance`` to the columns of ``latest_q``, which may hold one row
    per question or one per (tag, question). ``scope`` names columns both
    sides share and must match on too, such as (user_name, tag) for
    self-ingested pages.
    """
    scope = list(scope)
    choices = answer_choices(latest_q, latest_a, scope)
    joined = latest_q.join(choices, [*scope, "question_id"], "left" if keep_unanswered else "inner")
    accepted = F.try_element_at(
        F.filter("_accepted", lambda a: a["answer_id"] == F.col("accepted_answer_id")), F.lit(1)
    )
    found = accepted.isNotNull()
    return joined.select(
        *[F.col(c) for c in latest_q.columns],
        F.when(found, accepted["answer_id"]).otherwise(F.col("_best.answer_id")).alias("answer_id"),
        F.when(found, accepted["body"]).otherwise(F.col("_best.body")).alias("response_body"),
        F.when(found, accepted["score"]).otherwise(F.col("_best.score")).alias("answer_score"),
        F.when(F.col("_best").isNull(), F.lit(None).cast("boolean")).otherwise(found).alias("by_acceptance"),
    )


def documents(latest_q: DataFrame, latest_a: DataFrame, keep_unanswered: bool = False, by_tag: bool = False) -> DataFrame:
    """One document per question (per tag and question with ``by_tag``)."""
    chosen = chosen_answers(latest_q, latest_a, keep_unanswered)
    lead = ["tag"] if by_tag else []
    return chosen.select(
        *lead,
        "question_id",
        "title",
        F.col("body").alias("question_body"),
        "response_body",
    )


def ranked_answer_bodies(latest_q: DataFrame, latest_a: DataFrame) -> DataFrame:
    """One row per answered question with every answer body in ranked order.

    Order: accepted answer first, then score descending nulls last, then
    ``answer_id``. Bodies are collected per question before meeting the
    question row, so the join has one row per key on each side.
    """
    per_question = latest_a.groupBy("question_id").agg(
        F.collect_list(F.struct("answer_id", F.col("score").cast("bigint").alias("score"), "body")).alias("_answers")
    )
    joined = latest_q.join(per_question, "question_id")
    keyed = F.transform(
        "_answers",
        lambda a: F.struct(
            F.when(a["answer_id"] == F.col("accepted_answer_id"), 0).otherwise(1).alias("k0"),
            a["score"].isNull().alias("k1"),
            (-a["score"]).alias("k2"),
            a["answer_id"].alias("k3"),
            a["body"].alias("body"),
        ),
    )
    return joined.select(
        "question_id",
        "title",
        F.col("body").alias("question_body"),
        F.transform(F.array_sort(keyed), lambda x: x["body"]).alias("response_bodies"),
    )


def merge_by_question(docs_by_tag: DataFrame) -> DataFrame:
    """Merge per-tag documents: one row per question, content of its smallest tag.

    ``source_tags`` lists the tags that produced a document for it, sorted.
    """
    content = F.struct("title", "question_body", "response_body")
    return (
        docs_by_tag.groupBy("question_id")
        .agg(
            F.min_by(content, F.col("tag")).alias("_doc"),
            F.array_sort(F.collect_set("tag")).alias("source_tags"),
        )
        .select("question_id", "_doc.title", "_doc.question_body", "_doc.response_body", "source_tags")
    )


def content_digest(*cols: str) -> Column:
    """A digest of several nullable text columns where two nulls are equal."""
    return F.sha2(F.to_json(F.array(*[F.struct(F.col(c).alias("v")) for c in cols])), 256)


def render_json(docs: DataFrame) -> DataFrame:
    """``(question_id, json)`` with every key present, nulls written as JSON null."""
    body = F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})
    return docs.select("question_id", body.alias("json"))
