"""Projections, tag filters and joins between questions and answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.revisions import with_ids
from corpusmill.sources.tables import cut_lineage


def project_questions(questions: DataFrame) -> DataFrame:
    """The fields a document needs from question rows; rows without an id are dropped."""
    return questions.where(F.col("question_id").isNotNull()).select(
        "question_id",
        "title",
        F.col("body").alias("question_body"),
        "accepted_answer_id",
    )


def project_answers(answers: DataFrame) -> DataFrame:
    """The fields a document needs from answer rows; rows without both ids are dropped."""
    return with_ids(answers).select(
        "answer_id",
        "question_id",
        F.col("body").alias("response_body"),
        "score",
    )


def has_any_tag(tags_col: str, wanted: Sequence[str]):
    """True when the array holds at least one wanted tag (exact, case-sensitive)."""
    wanted_arr = F.array(*[F.lit(t) for t in wanted])
    return F.coalesce(F.arrays_overlap(F.col(tags_col), wanted_arr), F.lit(False))


def has_all_tags(tags_col: str, wanted: Sequence[str]):
    """True when the array holds every wanted tag; null or empty arrays never match."""
    wanted_arr = F.array(*[F.lit(t) for t in set(wanted)])
    col = F.col(tags_col)
    return F.coalesce(
        (F.size(col) > 0) & (F.size(F.array_except(wanted_arr, F.coalesce(col, F.array()))) == 0),
        F.lit(False),
    )


def filter_by_tags(questions: DataFrame, tags: Sequence[str], match: str = "any", tags_col: str = "tags") -> DataFrame:
    """Questions whose own tags hold any (or all) of ``tags``."""
    if match == "any":
        return questions.where(has_any_tag(tags_col, tags))
    if match == "all":
        return questions.where(has_all_tags(tags_col, tags))
    raise ValueError(f"match must be 'any' or 'all', not {match!r}")


#: Answer ids that may be sent to every executor: 16 MB at most.
BROADCAST_IDS = 1_000_000


def answers_ever_to(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """All rows of the answers that belonged to one of the questions in any revision.

    The ids are found from the two id columns alone. With them the full rows are
    filtered where they are read, so that no other question's answers are
    shuffled; more ids than may be broadcast are joined instead.
    """
    wanted = questions.select("question_id").distinct()
    ids = answers.select("answer_id", "question_id").join(wanted, "question_id", "left_semi").select("answer_id").distinct()
    ids = cut_lineage(answers.sparkSession, ids)
    return answers.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "answer_id", "left_semi")


def join_answers(latest_q: DataFrame, latest_a: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """One-to-many equi-join of questions to their answers (inner, or left outer)."""
    return latest_q.join(latest_a, "question_id", "left" if keep_unanswered else "inner")


def answers_for_questions(latest_a: DataFrame, question_ids: DataFrame) -> DataFrame:
    """Answers whose question is among ``question_ids`` (a semi join, no duplication)."""
    return latest_a.join(question_ids.select("question_id"), "question_id", "left_semi")


def unmatched_posts(question_ids: DataFrame, latest_a: DataFrame) -> DataFrame:
    """What the question-answer join drops, as ``(kind, post_id, question_id)``.

    Two anti joins: questions with no answer, and answers whose question never
    landed.
    """
    qids = question_ids.select("question_id").distinct()
    answered = latest_a.select("question_id")
    lonely = qids.join(answered, "question_id", "left_anti").select(
        F.lit("question").alias("kind"), F.col("question_id").alias("post_id"), "question_id"
    )
    orphans = latest_a.join(qids, "question_id", "left_anti").select(
        F.lit("answer").alias("kind"), F.col("answer_id").alias("post_id"), "question_id"
    )
    return lonely.unionByName(orphans)
