"""Jobs over posts: newest revisions, projections, tag filters and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import posts as post_ops
from corpusmill.operators import revisions
from corpusmill.plans import sql
from corpusmill.sources.tables import read_table

ANY_TAGS = ("dbt", "sql")
ALL_TAGS = ("python-polars", "python")
DEFAULT_TAG = "python-polars"


def latest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest revision of each question across folders, with the folders it landed under."""
    return revisions.latest_questions_with_folders(read_table(spark, data_dir, "questions"))


def latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest revision of each answer."""
    answers = read_table(spark, data_dir, "answers").withColumn("owner_user_id", F.col("owner.user_id"))
    latest = revisions.latest_answers(answers, payload=["is_accepted", "creation_date", "owner_user_id"])
    return latest.select(
        "answer_id", "question_id", "body", "score", "is_accepted", "creation_date", "last_activity_date", "owner_user_id"
    )


def project_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.project_questions(read_table(spark, data_dir, "questions"))


def project_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.project_answers(read_table(spark, data_dir, "answers"))


def _questions_with_tags(spark: SparkSession, data_dir: str, tags: Sequence[str], match: str) -> DataFrame:
    latest = revisions.latest_questions(read_table(spark, data_dir, "questions"), payload=["tags"])
    return post_ops.filter_by_tags(latest, tags, match).select("question_id", "title")


def questions_with_any_tag(spark: SparkSession, data_dir: str, tags: Sequence[str] = ANY_TAGS) -> DataFrame:
    """Questions whose newest revision carries at least one of ``tags``."""
    return _questions_with_tags(spark, data_dir, tags, "any")


def questions_with_all_tags(spark: SparkSession, data_dir: str, tags: Sequence[str] = ALL_TAGS) -> DataFrame:
    """Questions whose newest revision carries every one of ``tags``."""
    return _questions_with_tags(spark, data_dir, tags, "all")


def question_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest answer with its question's newest revision, one row per answer.

    This is the plain one-to-many join; a question holding a large share of all
    answers is split across tasks by adaptive skew-join handling.
    """
    latest_q = revisions.latest_questions(read_table(spark, data_dir, "questions"))
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"))
    joined = post_ops.join_answers(
        latest_q.select("question_id", "title", F.col("body").alias("question_body")),
        latest_a.select("answer_id", "question_id", F.col("body").alias("response_body"), "score"),
    )
    return joined.select("question_id", "answer_id", "title", "question_body", "response_body", "score")


def answers_for_tag_questions(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Newest answers to the questions landed under one folder tag, whatever their own tag."""
    questions = read_table(spark, data_dir, "questions").where(F.col("tag") == tag)
    latest_a = revisions.latest_answers(post_ops.answers_ever_to(read_table(spark, data_dir, "answers"), questions))
    return post_ops.answers_for_questions(latest_a, questions).select("answer_id", "question_id", "body", "score")


def unmatched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions with no answer and answers whose question never landed."""
    questions = read_table(spark, data_dir, "questions").where(F.col("question_id").isNotNull())
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"))
    return post_ops.unmatched_posts(questions, latest_a)


# ---------------------------------------------------------------- reference SQL

LATEST_QUESTIONS_SQL = f"""WITH {sql.latest_questions_cte()},
folders AS (SELECT question_id, list_sort(list(DISTINCT tag)) AS folder_tags
            FROM questions WHERE question_id IS NOT NULL GROUP BY question_id)
SELECT q.question_id, q.title, q.body, q.tags, q.accepted_answer_id, q.score,
       q.creation_date, q.last_activity_date, f.folder_tags
FROM latest_q q JOIN folders f USING (question_id)"""

LATEST_ANSWERS_SQL = f"""WITH {sql.latest_answers_cte()}
SELECT answer_id, question_id, body, score, is_accepted, creation_date, last_activity_date,
       owner.user_id AS owner_user_id
FROM latest_a"""

PROJECT_QUESTIONS_SQL = """SELECT question_id, title, body AS question_body, accepted_answer_id
FROM questions WHERE question_id IS NOT NULL"""

PROJECT_ANSWERS_SQL = """SELECT answer_id, question_id, body AS response_body, score
FROM answers WHERE answer_id IS NOT NULL AND question_id IS NOT NULL"""

QUESTIONS_WITH_ANY_TAG_SQL = f"""WITH {sql.latest_questions_cte()}
SELECT question_id, title FROM latest_q
WHERE coalesce(list_has_any(tags, ['dbt', 'sql']), false)"""

QUESTIONS_WITH_ALL_TAGS_SQL = f"""WITH {sql.latest_questions_cte()}
SELECT question_id, title FROM latest_q
WHERE coalesce(list_has_all(tags, ['python-polars', 'python']), false) AND len(tags) > 0"""

QUESTION_ANSWER_PAIRS_SQL = f"""WITH {sql.latest_questions_cte()}, {sql.latest_answers_cte()}
SELECT q.question_id, a.answer_id, q.title, q.body AS question_body, a.body AS response_body, a.score
FROM latest_q q JOIN latest_a a ON q.question_id = a.question_id"""

ANSWERS_FOR_TAG_QUESTIONS_SQL = f"""WITH {sql.latest_answers_cte()}
SELECT answer_id, question_id, body, score FROM latest_a
WHERE question_id IN (SELECT question_id FROM questions WHERE tag = 'python-polars')"""

UNMATCHED_POSTS_SQL = f"""WITH {sql.latest_answers_cte()},
qids AS (SELECT DISTINCT question_id FROM questions WHERE question_id IS NOT NULL)
SELECT 'question' AS kind, question_id AS post_id, question_id FROM qids
WHERE question_id NOT IN (SELECT question_id FROM latest_a)
UNION ALL
SELECT 'answer', answer_id, question_id FROM latest_a
WHERE question_id NOT IN (SELECT question_id FROM qids)"""
