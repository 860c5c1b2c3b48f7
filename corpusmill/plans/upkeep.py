"""Scheduled runs that keep the stored documents and passages current, and small."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import documents as docs_ops
from corpusmill.operators import posts as post_ops
from corpusmill.operators import retrieval
from corpusmill.operators.item_store import ItemStore
from corpusmill.operators.passages import PassageStore
from corpusmill.plans import clean, corpus
from corpusmill.sources.tables import landed_by, read_table, stored, work_folder

CONTENT = ["title", "question_body", "response_body"]


def document_store(spark: SparkSession, root: str) -> ItemStore:
    return ItemStore(spark, f"{root}/documents", "tag string, question_id long", "title string, question_body string, response_body string")


def passage_store(spark: SparkSession, root: str) -> PassageStore:
    return PassageStore(spark, f"{root}/passages", corpus.CHUNK_TOKENS)


def changed_documents(spark: SparkSession, data_dir: str, since: str | None, until: str | None) -> tuple[DataFrame, DataFrame | None]:
    """The documents, as of ``until``, of all questions that rows landed after ``since`` touch, and the ids of these questions."""
    questions, answers = (landed_by(read_table(spark, data_dir, name), until) for name in ("questions", "answers"))
    if since is None:
        return clean.all_tag_documents(questions, answers), None
    touched = stored(spark, corpus.questions_touched_after(questions, answers, since), "touched")
    wanted = questions.join(touched, "question_id", "left_semi")
    return clean.all_tag_documents(wanted, post_ops.answers_ever_to(answers, wanted)), touched


def refresh_documents(store: ItemStore, docs: DataFrame, touched: DataFrame | None, until: str | None = None, is_stored: bool = False) -> str:
    return store.refresh(docs.withColumn("digest", docs_ops.content_digest(*CONTENT)), touched, until=until, is_stored=is_stored)


def run_update(spark: SparkSession, data_dir: str, root: str, until: str | None = None) -> None:
    """One scheduled run: bring both stores up to all rows landed by ``until`` (an ISO timestamp).

    Goes on from where the stores are, so a run that stopped is made up for by
    the next, and repeating a run changes nothing.
    """
    documents, passages = document_store(spark, root), passage_store(spark, root)
    reached = [documents.until(), passages.until()]
    docs, touched = changed_documents(spark, data_dir, None if None in reached else min(reached), until)
    docs = stored(spark, docs, "documents")
    refresh_documents(documents, docs, touched, until, is_stored=True)
    texts = retrieval.corpus_text(docs_ops.merge_by_question(docs))
    passages.refresh(texts, None if touched is None else touched.withColumnRenamed("question_id", "doc_id"), until)


def month_ends(spark: SparkSession, data_dir: str) -> list[str]:
    """The last microsecond of each month (UTC) in which rows landed, in order. As many as there are months."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    landed = [read_table(spark, data_dir, name).select(F.year(day).alias("y"), F.month(day).alias("m")) for name in ("questions", "answers")]
    months = sorted(map(tuple, landed[0].union(landed[1]).distinct().collect()))
    return [f"{y:04}-{m:02}-{calendar.monthrange(y, m)[1]}T23:59:59.999999Z" for y, m in months]


def compact_stores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Update both stores once for each month in which rows landed, compact them, and measure what is left.

    Returns ``store, items, stored_rows, characters, bytes, files`` for each.
    """
    root = root or work_folder(spark, "stores")
    for until in month_ends(spark, data_dir):
        run_update(spark, data_dir, root, until)
    measured = []
    for name, store, texts in (("documents", document_store(spark, root), CONTENT), ("passages", passage_store(spark, root), ["text"])):
        store.compact()
        characters = sum((F.coalesce(F.length(c), F.lit(0)) for c in texts), F.lit(0).cast("long"))
        items, n_characters = store.items().agg(F.count("*"), F.coalesce(F.sum(characters), F.lit(0))).first()
        rows, n_bytes, files = store.size()
        measured.append((name, items, rows, n_characters, n_bytes, files))
    return spark.createDataFrame(measured, "store string, items long, stored_rows long, characters long, bytes long, files long")
