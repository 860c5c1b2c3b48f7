"""Readers for API responses saved as JSON files (``input/{tag}/questions.json``).

A file holds one response envelope ``{"items": [...], "has_more": ...}``,
pretty-printed (``layout="document"``) or one envelope per line
(``layout="lines"``). Reading is strict: a truncated file fails the job
(``FAILFAST``), and an envelope without an ``items`` array (an error response,
or a bare array of posts) fails it too, so an unreadable file can never look
like a tag without questions. Unknown fields are ignored; absent optional
fields are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import schemas
from corpusmill.sources import paths

QUESTION_FIELDS = ["question_id", "title", "body", "tags", "accepted_answer_id", "score", "view_count",
                   "answer_count", "is_answered", "creation_date", "last_activity_date", "owner", "link"]
ANSWER_FIELDS = ["answer_id", "question_id", "body", "score", "is_accepted", "creation_date",
                 "last_activity_date", "owner"]


def envelope_path(root: str, tag: str, kind: str, user: str | None = None) -> str:
    """``input/{tag}/{kind}.json``, or ``input/{user}/{tag}/{kind}.json`` for a user's own files."""
    base = f"{root.rstrip('/')}/input"
    if user is not None:
        base = f"{base}/{paths.check_user(user)}"
    return f"{base}/{paths.check_tag(tag)}/{paths.check_kind(kind)}.json"


def read_envelopes(spark: SparkSession, path: str, layout: str = "document") -> DataFrame:
    """The envelopes in ``path`` with the fixed envelope schema."""
    if layout not in ("document", "lines"):
        raise ValueError(f"layout must be 'document' or 'lines', not {layout!r}")
    return (
        spark.read.schema(schemas.ENVELOPE)
        .option("multiLine", layout == "document")
        .option("mode", "FAILFAST")
        .json(path)
    )


def unnest_items(envelopes: DataFrame) -> DataFrame:
    """One row per item; an envelope without an ``items`` array fails the job."""
    guarded = F.coalesce(
        F.col("items"),
        F.raise_error(F.lit("response without an items array (error envelope, bare array or truncated file)")),
    )
    return envelopes.select(F.inline(guarded))


def read_posts(spark: SparkSession, root: str, tag: str, kind: str, user: str | None = None,
               layout: str = "document") -> DataFrame:
    """One tag's questions or answers from saved envelopes, with the landed-table columns."""
    items = unnest_items(read_envelopes(spark, envelope_path(root, tag, kind, user), layout))
    fields = QUESTION_FIELDS if kind == "questions" else ANSWER_FIELDS
    table = schemas.QUESTIONS if kind == "questions" else schemas.ANSWERS
    cols = []
    for f in table.fields:
        if f.name == "tag":
            cols.append(F.lit(tag).alias("tag"))
        elif f.name in fields:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return items.select(*cols)


def read_questions(spark: SparkSession, root: str, tag: str, user: str | None = None, layout: str = "document") -> DataFrame:
    return read_posts(spark, root, tag, "questions", user, layout)


def read_answers(spark: SparkSession, root: str, tag: str, user: str | None = None, layout: str = "document") -> DataFrame:
    return read_posts(spark, root, tag, "answers", user, layout)
