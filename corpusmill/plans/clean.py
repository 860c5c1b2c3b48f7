"""The clean jobs: landed questions and answers to one document per question.

A document holds ``question_id``, ``title``, ``question_body`` and
``response_body``. Questions are the newest revision of each question among the
rows of a folder tag; answers are the newest revision of each answer from any
folder; the response is the chosen answer (accepted, else best scored, else
lowest id). Text passes through unchanged unless a plain-text variant is asked
for.

Each job comes in two forms: a transform over DataFrames (``*_documents``) and
a job over a folder of landed tables that returns the result. ``run_clean``
and friends also write it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text
from corpusmill.operators import documents as docs_ops
from corpusmill.operators import posts as post_ops
from corpusmill.operators import revisions
from corpusmill.plans import sql
from corpusmill.sources import envelopes, sinks
from corpusmill.sources.tables import landed_by, read_table

DEFAULT_TAG = "python-polars"
# The landing cutoff of the as-of rebuild, in UTC.
DEFAULT_CUTOFF = "2025-03-01T00:00:00Z"

QUESTION_FIELDS = ["question_id", "tag", "title", "body", "accepted_answer_id", "last_activity_date"]
ANSWER_FIELDS = ["answer_id", "question_id", "body", "score", "last_activity_date"]


# ---------------------------------------------------------------- transforms


def tag_documents(questions: DataFrame, answers: DataFrame, tag: str, keep_unanswered: bool = False) -> DataFrame:
    """Documents of one folder tag. The tag filter reaches the Parquet scan."""
    questions = questions.where(F.col("tag") == tag)
    latest_q = revisions.latest_questions(questions, payload=["title", "body"])
    latest_a = revisions.latest_answers(post_ops.answers_ever_to(answers, questions))
    return docs_ops.documents(latest_q, latest_a, keep_unanswered=keep_unanswered)


def all_tag_documents(questions: DataFrame, answers: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """Documents of every folder tag (or of ``tags``), keyed by (tag, question_id)."""
    if tags is not None:
        questions = questions.where(F.col("tag").isin(list(tags)))
        answers = post_ops.answers_ever_to(answers, questions)
    latest_q = revisions.latest_questions(questions, by_tag=True)
    latest_a = revisions.latest_answers(answers)
    return docs_ops.documents(latest_q, latest_a, by_tag=True)


def plain_text_documents(docs: DataFrame) -> DataFrame:
    """Documents with title and both bodies converted from HTML to plain text."""
    return docs.select(
        "question_id",
        text.html_to_text("title").alias("title"),
        text.html_to_text("question_body").alias("question_body"),
        text.html_to_text("response_body").alias("response_body"),
    )


def _tables(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> tuple[DataFrame, DataFrame]:
    questions = landed_by(read_table(spark, data_dir, "questions"), cutoff)
    answers = landed_by(read_table(spark, data_dir, "answers"), cutoff)
    return questions, answers


# ---------------------------------------------------------------- jobs


def clean_tag(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Flagship: one document per answered question of one folder tag."""
    questions, answers = _tables(spark, data_dir)
    return tag_documents(questions, answers, tag)


def clean_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship for every folder tag at once, one document set per tag."""
    questions, answers = _tables(spark, data_dir)
    return all_tag_documents(questions, answers)


def clean_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every tag's documents as they stood when rows landed by ``cutoff`` were all there was."""
    questions, answers = _tables(spark, data_dir, cutoff)
    return all_tag_documents(questions, answers)


def clean_tag_plain_text(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """The flagship with HTML converted to text after the answer is chosen."""
    return plain_text_documents(clean_tag(spark, data_dir, tag))


def clean_tag_keep_unanswered(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """The flagship keeping unanswered questions with a null response."""
    questions, answers = _tables(spark, data_dir)
    return tag_documents(questions, answers, tag, keep_unanswered=True)


def clean_tag_all_answers(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """One document per answered question with every answer body in ranked order."""
    questions, answers = _tables(spark, data_dir)
    questions = questions.where(F.col("tag") == tag)
    latest_q = revisions.latest_questions(questions, payload=["title", "body"])
    latest_a = revisions.latest_answers(post_ops.answers_ever_to(answers, questions))
    return docs_ops.ranked_answer_bodies(latest_q, latest_a)


def best_answer_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen answer of every question over all folders, and why it was chosen."""
    questions, answers = _tables(spark, data_dir)
    latest_q = revisions.latest_questions(questions)
    latest_a = revisions.latest_answers(answers)
    chosen = docs_ops.chosen_answers(latest_q, latest_a)
    return chosen.select("question_id", "answer_id", F.col("answer_score").alias("score"), "by_acceptance")


def merge_tag_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """One corpus: each question once, with every tag that produced a document for it."""
    return docs_ops.merge_by_question(clean_all_tags(spark, data_dir))


def render_document_json(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Each document of one tag as a JSON text with null fields kept."""
    return docs_ops.render_json(clean_tag(spark, data_dir, tag))


def run_clean(
    spark: SparkSession,
    data_dir: str,
    root: str,
    user: str,
    tag: str = DEFAULT_TAG,
    plain_text: bool = False,
    one_file_per_document: bool = False,
) -> str:
    """Scheduled entry point: clean one tag and replace ``cleaned/{user}/{tag}``.

    Reading fails on unreadable input instead of producing no rows; an empty
    tag clears the tag's earlier output; other tags are untouched.
    """
    docs = clean_tag(spark, data_dir, tag)
    if plain_text:
        docs = plain_text_documents(docs)
    writer = sinks.write_document_files if one_file_per_document else sinks.write_documents
    return writer(spark, docs, root, user, tag)


def run_clean_files(
    spark: SparkSession,
    root: str,
    user: str,
    tag: str = DEFAULT_TAG,
    input_user: str | None = None,
    layout: str = "document",
    plain_text: bool = False,
    one_file_per_document: bool = False,
) -> str:
    """Clean one tag from saved API responses (``input/{tag}/*.json``) into ``cleaned/{user}/{tag}``.

    ``input_user`` reads a user's own saved responses instead of the shared
    ones. Truncated files and responses without items fail the job before
    anything is written.
    """
    questions = envelopes.read_questions(spark, root, tag, input_user, layout)
    answers = envelopes.read_answers(spark, root, tag, input_user, layout)
    docs = tag_documents(questions, answers, tag)
    if plain_text:
        docs = plain_text_documents(docs)
    writer = sinks.write_document_files if one_file_per_document else sinks.write_documents
    return writer(spark, docs, root, user, tag)


def run_clean_all_tags(spark: SparkSession, data_dir: str, path: str, tags: Sequence[str] | None = None) -> None:
    """Write every tag's documents as JSON lines partitioned by tag, replacing only the tags written."""
    questions, answers = _tables(spark, data_dir)
    sinks.overwrite_partitions(all_tag_documents(questions, answers, tags), path, ["tag"], fmt="json")


# ---------------------------------------------------------------- reference SQL

CLEAN_TAG_SQL = f"""WITH
{sql.latest_questions_cte("(SELECT * FROM questions WHERE tag = 'python-polars')")},
{sql.latest_answers_cte()},
{sql.chosen_cte()}
SELECT question_id, title, body AS question_body, response_body FROM chosen"""

CLEAN_ALL_TAGS_SQL = sql.all_tags_documents_sql()

CLEAN_AS_OF_SQL = sql.all_tags_documents_sql(cutoff="2025-03-01 00:00:00+00")

CLEAN_TAG_KEEP_UNANSWERED_SQL = f"""WITH
{sql.latest_questions_cte("(SELECT * FROM questions WHERE tag = 'python-polars')")},
{sql.latest_answers_cte()},
{sql.chosen_cte()}
SELECT q.question_id, q.title, q.body AS question_body, c.response_body
FROM latest_q q LEFT JOIN chosen c ON q.question_id = c.question_id"""

CLEAN_TAG_ALL_ANSWERS_SQL = f"""WITH
{sql.latest_questions_cte("(SELECT * FROM questions WHERE tag = 'python-polars')")},
{sql.latest_answers_cte()}
SELECT q.question_id, q.title, q.body AS question_body,
       list(a.body ORDER BY coalesce(a.answer_id = q.accepted_answer_id, false) DESC,
                            a.score DESC NULLS LAST, a.answer_id) AS response_bodies
FROM latest_q q JOIN latest_a a ON q.question_id = a.question_id
GROUP BY q.question_id, q.title, q.body"""

BEST_ANSWER_PER_QUESTION_SQL = f"""WITH
{sql.latest_questions_cte()},
{sql.latest_answers_cte()},
{sql.chosen_cte()}
SELECT question_id, answer_id, answer_score AS score, by_acceptance FROM chosen"""

MERGE_TAG_CORPORA_SQL = f"""WITH docs AS ({CLEAN_ALL_TAGS_SQL})
SELECT question_id,
       (list(title ORDER BY tag))[1] AS title,
       (list(question_body ORDER BY tag))[1] AS question_body,
       (list(response_body ORDER BY tag))[1] AS response_body,
       list_sort(list(DISTINCT tag)) AS source_tags
FROM docs GROUP BY question_id"""
