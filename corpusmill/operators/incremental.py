"""An incrementally maintained document table.

The store keeps three Parquet datasets under one folder:

``questions`` and ``answers``
    the landed rows, each batch appended as its own ``batch`` partition;
``documents``
    one document per (tag, question_id), partitioned by ``tag``.

``apply`` appends newly landed rows, then recomputes the documents of the
(tag, question) keys they touch: keys of new question rows, and every tag's key
of a question that gained, changed or lost an answer. Only the tags holding a
touched key are rewritten; the stored rows are never rewritten, so a small batch
writes what it brought.

Earlier revisions stay in the store. An answer that moves to another question is
therefore known under both, also when a run stopped halfway and its batch is
applied again. Newest-revision picks are maxima, so applying the same rows twice
changes nothing, and the order in which rows arrive does not matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.operators import documents as docs_ops
from corpusmill.operators import posts as post_ops
from corpusmill.operators import revisions
from corpusmill.sources import sinks

QUESTION_STATE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("accepted_answer_id", T.LongType()),
    ]
)
ANSWER_STATE = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("question_id", T.LongType()),
    ]
)
DOCUMENTS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("question_body", T.StringType()),
        T.StructField("response_body", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


# Hash buckets of the state tables; size them so one bucket is a few hundred MB.
DEFAULT_BUCKETS = 16


class KeyedState:
    """A Parquet table holding the newest row per key, merged batch by batch.

    Rows are partitioned by a hash bucket of ``bucket_key``; a merge rewrites
    only the buckets its rows fall in, keeping per key the row greatest on
    ``order`` (descending, nulls last). Merging is idempotent and order-free.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: list[str],
        order: tuple,
        bucket_key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order
        self.bucket_key = bucket_key
        self.buckets = buckets
        self.columns = [f.name for f in schema.fields]

    def read(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        if sinks.path_exists(self.spark, self.path):
            return self.spark.read.schema(full).parquet(self.path).select(*self.columns)
        return self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64(F.col(self.bucket_key)), F.lit(self.buckets)).cast("int")
        staging = f"{self.path}.staging-{uuid.uuid4().hex[:12]}"
        new = sinks.materialize(self.spark, rows.select(*self.columns).withColumn("bucket", bucket), staging + "-new")
        # At most ``buckets`` small integers reach the driver.
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if touched:
            full = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
            old = (
                self.spark.read.schema(full).parquet(self.path).where(F.col("bucket").isin(touched))
                if sinks.path_exists(self.spark, self.path)
                else self.spark.createDataFrame([], full)
            )
            merged = revisions.newest(old.unionByName(new), self.keys, self.order, payload=[*self.columns, "bucket"])
            stored = sinks.materialize(self.spark, merged.select(*self.columns, "bucket"), staging)
            sinks.overwrite_partitions(stored, self.path, ["bucket"])
            sinks.remove_own_folder(self.spark, staging)
        sinks.remove_own_folder(self.spark, staging + "-new")


class DocumentStore:
    """Documents per (tag, question) kept current by merging landed rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if sinks.path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path).select(*schema.names)
        return self.spark.createDataFrame([], schema)

    def documents(self) -> DataFrame:
        """The stored documents: tag, question_id, title, question_body, response_body."""
        docs = self._read("documents", DOCUMENTS).where(F.col("question_id").isNotNull())
        return docs.select("tag", "question_id", "title", "question_body", "response_body")

    def apply(self, questions: DataFrame, answers: DataFrame, batch: str | None = None) -> None:
        """Merge newly landed question and answer rows (table columns).

        A batch that has a name is stored once, however often it is applied.
        """
        batch = batch or f"b{uuid.uuid4().hex[:12]}"
        new_q = sinks.materialize(
            self.spark,
            questions.where(F.col("question_id").isNotNull()).select(*QUESTION_STATE.names),
            f"{self.root}/questions/batch={batch}",
        )
        new_a = sinks.materialize(
            self.spark,
            revisions.with_ids(answers).select(*ANSWER_STATE.names),
            f"{self.root}/answers/batch={batch}",
        )
        all_q, all_a = self._read("questions", QUESTION_STATE), self._read("answers", ANSWER_STATE)

        # Every question that any revision of the new answers ever belonged to.
        answered = (
            all_a.select("answer_id", "question_id")
            .join(new_a.select("answer_id").distinct(), "answer_id", "left_semi")
            .select("question_id")
            .distinct()
        )
        keys = all_q.select("tag", "question_id")
        attempt = uuid.uuid4().hex[:12]
        touched_folder = f"{self.root}/_staging/touched-{attempt}"
        touched = sinks.materialize(
            self.spark,
            new_q.select("tag", "question_id").unionByName(keys.join(answered, "question_id", "left_semi")).distinct(),
            touched_folder,
        )
        latest_q = revisions.latest_questions(all_q.join(touched, ["tag", "question_id"], "left_semi"), by_tag=True)
        latest_a = revisions.latest_answers(post_ops.answers_ever_to(all_a, touched))
        fresh = docs_ops.documents(latest_q, latest_a, by_tag=True)

        tags = touched.select("tag").distinct()
        kept = (
            self._read("documents", DOCUMENTS)
            .join(tags, "tag", "left_semi")
            .join(touched, ["tag", "question_id"], "left_anti")
            .where(F.col("question_id").isNotNull())
        )
        # One marker row (null question_id) per rewritten tag, so a tag whose
        # documents all went away is still replaced, with nothing deleted by path.
        markers = tags.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENTS if f.name != "tag"], "tag")
        rows = kept.select(*DOCUMENTS.names).unionByName(fresh.select(*DOCUMENTS.names)).unionByName(markers)
        # A partition cannot be read and overwritten by the same job.
        documents_folder = f"{self.root}/_staging/documents-{attempt}"
        ready = sinks.materialize(self.spark, rows, documents_folder)
        sinks.overwrite_partitions(ready, f"{self.root}/documents", ["tag"])
        for folder in (touched_folder, documents_folder):
            sinks.remove_own_folder(self.spark, folder)
