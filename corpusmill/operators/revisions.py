"""Newest revision of each post.

A post lands several times: retried pages repeat rows and edits repeat an id
with a later ``last_activity_date``. The newest revision is the row that is
greatest on an ordering that starts with ``last_activity_date`` and breaks ties
on content columns, every part descending with nulls last.

All functions here pick it with ``max(struct(order..., payload...))`` grouped
by the key. Spark compares structs field by field with null as the smallest
value, so the maximum is exactly "descending, nulls last" on the order fields.
Unlike a ``row_number`` window this aggregates partially before the shuffle,
so repeated rows of one key collapse on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUESTION_ORDER = ("last_activity_date", "title", "body", "accepted_answer_id")
ANSWER_ORDER = ("last_activity_date", "body", "score", "question_id")


def newest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row greatest on ``order``, with ``payload`` columns.

    Columns in ``payload`` ride after the order fields; when rows tie on the
    whole order, the one greatest on the payload wins, which is deterministic.
    """
    fields = [c for c in dict.fromkeys([*order, *payload]) if c not in keys]
    if not fields:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_newest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in fields])


def with_ids(answers: DataFrame) -> DataFrame:
    """Answer rows that can be attributed: both ids present."""
    return answers.where(F.col("answer_id").isNotNull() & F.col("question_id").isNotNull())


def latest_questions(questions: DataFrame, payload: Sequence[str] = (), by_tag: bool = False) -> DataFrame:
    """Newest revision per ``question_id`` (per ``(tag, question_id)`` if ``by_tag``).

    With ``by_tag`` the rows are dealt by question alone, so that answers can be
    joined to them without moving their texts a second time.
    """
    rows = questions.where(F.col("question_id").isNotNull())
    if by_tag:
        return newest(rows.repartition("question_id"), ["tag", "question_id"], QUESTION_ORDER, payload)
    return newest(rows, ["question_id"], QUESTION_ORDER, payload)


def latest_answers(answers: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """Newest revision per ``answer_id`` among rows with both ids."""
    return newest(with_ids(answers), ["answer_id"], ANSWER_ORDER, payload)


def latest_questions_with_folders(questions: DataFrame) -> DataFrame:
    """Newest revision per question plus the sorted distinct folder tags it landed under.

    Both come out of one aggregation, so the folder list costs no extra shuffle.
    """
    payload = ["tags", "score", "creation_date"]
    fields = list(dict.fromkeys([*QUESTION_ORDER, *payload]))
    return (
        questions.where(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(
            F.max(F.struct(*fields)).alias("_newest"),
            F.array_sort(F.collect_set("tag")).alias("folder_tags"),
        )
        .select(
            "question_id",
            F.col("_newest.title").alias("title"),
            F.col("_newest.body").alias("body"),
            F.col("_newest.tags").alias("tags"),
            F.col("_newest.accepted_answer_id").alias("accepted_answer_id"),
            F.col("_newest.score").alias("score"),
            F.col("_newest.creation_date").alias("creation_date"),
            F.col("_newest.last_activity_date").alias("last_activity_date"),
            "folder_tags",
        )
    )


def order_key(order: Sequence[str]) -> Column:
    """The struct whose maximum is the newest revision."""
    return F.struct(*[F.col(c) for c in order])
