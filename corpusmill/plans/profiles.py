"""Profiles of the landed posts: per tag, per post, per user and per latency.

All of them are grouped aggregations with partial (map-side) aggregation, so a
hot tag, question or user is reduced before any shuffle. Per-group rankings
use ``row_number() <= k``, which Spark plans with a partial group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators import quantiles, revisions
from corpusmill.plans import sql
from corpusmill.sources.tables import cut_lineage, read_table, work_folder

DAY_SECONDS = 86_400


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder tag: rows, distinct questions, repeats, answers, unanswered and null bodies."""
    questions = read_table(spark, data_dir, "questions")
    per_question = questions.groupBy("tag", "question_id").agg(
        F.count("*").alias("rows"),
        F.max(revisions.order_key(revisions.QUESTION_ORDER)).alias("_newest"),
    )
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"))
    answer_counts = latest_a.groupBy("question_id").agg(F.count("*").alias("n_answers"))
    joined = per_question.join(answer_counts, "question_id", "left")
    has_id = F.col("question_id").isNotNull()
    return joined.groupBy("tag").agg(
        F.sum("rows").alias("question_rows"),
        F.count_if(has_id).alias("questions"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(has_id, F.col("n_answers"))), F.lit(0)).alias("answers"),
        F.count_if(has_id & F.col("n_answers").isNull()).alias("unanswered"),
        F.count_if(has_id & F.col("_newest.body").isNull()).alias("null_bodies"),
    )


def accepted_answer_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose accepted answer id matches no landed answer row at all."""
    latest_q = revisions.latest_questions(read_table(spark, data_dir, "questions"))
    answer_ids = read_table(spark, data_dir, "answers").select(F.col("answer_id").alias("accepted_answer_id"))
    return (
        latest_q.where(F.col("accepted_answer_id").isNotNull())
        .join(answer_ids, "accepted_answer_id", "left_anti")
        .select("question_id", "accepted_answer_id")
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: rows landed, distinct revisions, body versions, folders and landing span.

    Distinct counts use per-post sets (a post has few rows), and bodies enter
    them as SHA-256 digests so large texts are not held in the sets.
    """
    q = read_table(spark, data_dir, "questions").select(
        F.lit("question").alias("kind"), F.col("question_id").alias("post_id"),
        "last_activity_date", "body", "tag", "fetched_at",
    )
    a = read_table(spark, data_dir, "answers").where(F.col("answer_id").isNotNull()).select(
        F.lit("answer").alias("kind"), F.col("answer_id").alias("post_id"),
        "last_activity_date", "body", "tag", "fetched_at",
    )
    return (
        q.unionByName(a)
        .groupBy("kind", "post_id")
        .agg(
            F.count("*").alias("rows"),
            F.size(F.collect_set("last_activity_date")).cast("bigint").alias("revisions"),
            F.size(F.collect_set(F.sha2("body", 256))).cast("bigint").alias("body_versions"),
            F.size(F.collect_set("tag")).cast("bigint").alias("folders"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _first_answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answered question with a main tag: seconds from question to its first answer."""
    latest_q = revisions.latest_questions(read_table(spark, data_dir, "questions"), payload=["tags", "creation_date"])
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"), payload=["creation_date"])
    first = latest_a.groupBy("question_id").agg(F.min("creation_date").alias("first_answer"))
    main = latest_q.select(
        "question_id", F.try_element_at("tags", F.lit(1)).alias("tag"), "creation_date"
    ).where(F.col("tag").isNotNull())
    return main.join(first, "question_id").select(
        "tag", (F.col("first_answer") - F.col("creation_date")).alias("latency")
    )


def answer_latency_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main tag: exact median and 90th percentile of first-answer latency."""
    latency = cut_lineage(spark, _first_answer_latency(spark, data_dir))
    out = quantiles.exact_percentiles(latency, "tag", "latency", [0.5, 0.9], ["median_seconds", "p90_seconds"])
    return out.select("tag", F.col("n").alias("questions"), "median_seconds", "p90_seconds")


def approx_answer_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main tag: approximate 50th, 90th and 99th percentile latency (rank error ~n/10000)."""
    latency = _first_answer_latency(spark, data_dir)
    out = quantiles.approx_percentiles(
        latency, "tag", "latency", [0.5, 0.9, 0.99], ["p50_seconds", "p90_seconds", "p99_seconds"]
    )
    return out.select("tag", F.col("n").alias("questions"), "p50_seconds", "p90_seconds", "p99_seconds")


def _latest_answers_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = read_table(spark, data_dir, "answers").withColumn("user_id", F.col("owner.user_id"))
    return revisions.latest_answers(answers, payload=["tag", "user_id", "is_accepted"])


def approx_distinct_answerers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder tag: HyperLogLog++ estimate of distinct answerers (1% standard error)."""
    latest = _latest_answers_with_owner(spark, data_dir)
    return latest.groupBy("tag").agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("answerers_estimate")
    )


def top_answerers_per_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active answerers of each folder tag."""
    latest = _latest_answers_with_owner(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = latest.groupBy("tag", "user_id").agg(
        F.count("*").alias("answers"),
        F.count_if(F.col("is_accepted")).alias("accepted"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
    )
    order = Window.partitionBy("tag").orderBy(F.desc("answers"), F.desc("total_score"), F.asc("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "user_id", "answers", "accepted", "total_score")


def top_questions_per_tag(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest scored questions of each folder tag."""
    latest = revisions.latest_questions(read_table(spark, data_dir, "questions"), payload=["score"], by_tag=True)
    order = Window.partitionBy("tag").orderBy(F.desc_nulls_last("score"), F.asc("question_id"))
    ranked = latest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "question_id", "score", "title")


def answers_per_question_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions have 0, 1, 2, ... newest answers."""
    qids = read_table(spark, data_dir, "questions").where(F.col("question_id").isNotNull()).select("question_id").distinct()
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"))
    counts = latest_a.groupBy("question_id").agg(F.count("*").alias("n"))
    per_question = qids.join(counts, "question_id", "left").select(F.coalesce("n", F.lit(0)).alias("n_answers"))
    return per_question.groupBy("n_answers").agg(F.count("*").alias("questions"))


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: questions asked, answers given, accepted answers and answer score."""
    questions = read_table(spark, data_dir, "questions").withColumn("user_id", F.col("owner.user_id"))
    latest_q = revisions.latest_questions(questions, payload=["user_id"])
    asked = latest_q.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("questions"))
    latest_a = _latest_answers_with_owner(spark, data_dir).where(F.col("user_id").isNotNull())
    given = latest_a.groupBy("user_id").agg(
        F.count("*").alias("answers"),
        F.count_if(F.col("is_accepted")).alias("accepted"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("answer_score"),
    )
    both = asked.join(given, "user_id", "full_outer")
    return both.select(
        "user_id",
        F.coalesce("questions", F.lit(0)).alias("questions"),
        F.coalesce("answers", F.lit(0)).alias("answers"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("answer_score", F.lit(0)).alias("answer_score"),
    )


def quarantine_rules(rows: DataFrame, kind: str, id_col: str) -> DataFrame:
    """One row per failed validity rule per input row; comparisons with nulls do not fail."""
    rules = [
        ("null_body", F.col("body").isNull()),
        ("activity_before_creation", F.col("last_activity_date") < F.col("creation_date")),
        ("created_after_fetch", F.col("creation_date") > F.unix_seconds("fetched_at")),
    ]
    if kind == "answer":
        rules.insert(0, ("null_question_id", F.col("question_id").isNull()))
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return rows.select(
        F.lit(kind).alias("kind"), F.col(id_col).alias("post_id"), "fetched_at", F.explode(failed).alias("reason")
    )


def quarantine_posts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write landed rows breaking a validity rule, with the rule, to a quarantine table and read it.

    Repeats are kept; each run replaces the table.
    """
    path = path or work_folder(spark, "quarantined-posts")
    q = quarantine_rules(read_table(spark, data_dir, "questions"), "question", "question_id")
    a = quarantine_rules(read_table(spark, data_dir, "answers"), "answer", "answer_id")
    flagged = q.unionByName(a)
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path)


def late_answer_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that landed more than a day after their question first landed."""
    q_landed = (
        read_table(spark, data_dir, "questions")
        .groupBy("question_id")
        .agg(F.min("fetched_at").alias("question_landed_at"))
    )
    answers = revisions.with_ids(read_table(spark, data_dir, "answers"))
    a_landed = answers.groupBy("answer_id").agg(
        F.min("fetched_at").alias("answer_landed_at"),
        F.max(revisions.order_key(revisions.ANSWER_ORDER)).alias("_newest"),
    ).select("answer_id", F.col("_newest.question_id").alias("question_id"), "answer_landed_at")
    gap = F.unix_micros("answer_landed_at") - F.unix_micros("question_landed_at")
    return (
        a_landed.join(q_landed, "question_id")
        .where(gap > F.lit(DAY_SECONDS * 1_000_000))
        .select(
            "answer_id", "question_id", "question_landed_at", "answer_landed_at",
            F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


# ---------------------------------------------------------------- reference SQL

TAG_PROFILE_SQL = f"""WITH {sql.latest_answers_cte()},
{sql.latest_questions_cte(by_tag=True)},
per_q AS (SELECT tag, question_id, count(*) AS rows FROM questions GROUP BY tag, question_id),
n_a AS (SELECT question_id, count(*) AS n FROM latest_a GROUP BY question_id)
SELECT p.tag, sum(p.rows)::BIGINT AS question_rows,
       count(p.question_id) AS questions,
       count(*) FILTER (WHERE p.question_id IS NOT NULL AND p.rows > 1) AS repeated_ids,
       coalesce(sum(n.n) FILTER (WHERE p.question_id IS NOT NULL), 0)::BIGINT AS answers,
       count(*) FILTER (WHERE p.question_id IS NOT NULL AND n.n IS NULL) AS unanswered,
       count(*) FILTER (WHERE p.question_id IS NOT NULL AND l.body IS NULL) AS null_bodies
FROM per_q p LEFT JOIN n_a n ON p.question_id = n.question_id
LEFT JOIN latest_q l ON l.tag = p.tag AND l.question_id = p.question_id
GROUP BY p.tag"""

ACCEPTED_ANSWER_MISSING_SQL = f"""WITH {sql.latest_questions_cte()}
SELECT question_id, accepted_answer_id FROM latest_q
WHERE accepted_answer_id IS NOT NULL
  AND accepted_answer_id NOT IN (SELECT answer_id FROM answers WHERE answer_id IS NOT NULL)"""

REVISION_HISTORY_SQL = """
SELECT 'question' AS kind, question_id AS post_id, count(*) AS rows,
       count(DISTINCT last_activity_date) AS revisions, count(DISTINCT body) AS body_versions,
       count(DISTINCT tag) AS folders, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM questions GROUP BY question_id
UNION ALL
SELECT 'answer', answer_id, count(*), count(DISTINCT last_activity_date), count(DISTINCT body),
       count(DISTINCT tag), min(fetched_at), max(fetched_at)
FROM answers WHERE answer_id IS NOT NULL GROUP BY answer_id"""

_LATENCY_CTE = f"""{sql.latest_questions_cte()}, {sql.latest_answers_cte()},
first_a AS (SELECT question_id, min(creation_date) AS first_answer FROM latest_a GROUP BY question_id),
lat AS (SELECT q.tags[1] AS tag, f.first_answer - q.creation_date AS latency
        FROM latest_q q JOIN first_a f USING (question_id)
        WHERE len(q.tags) > 0 AND q.tags[1] IS NOT NULL)"""

ANSWER_LATENCY_BY_TAG_SQL = f"""WITH {_LATENCY_CTE}
SELECT tag, count(*) AS questions,
       quantile_cont(latency, 0.5) AS median_seconds, quantile_cont(latency, 0.9) AS p90_seconds
FROM lat GROUP BY tag"""

TOP_ANSWERERS_PER_TAG_SQL = f"""WITH {sql.latest_answers_cte()},
per_user AS (SELECT tag, owner.user_id AS user_id, count(*) AS answers,
                    count(*) FILTER (WHERE is_accepted) AS accepted,
                    coalesce(sum(score), 0)::BIGINT AS total_score
             FROM latest_a WHERE owner.user_id IS NOT NULL GROUP BY tag, owner.user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag
             ORDER BY answers DESC, total_score DESC, user_id) AS rank FROM per_user)
SELECT tag, rank::INTEGER AS rank, user_id, answers, accepted, total_score FROM ranked WHERE rank <= 10"""

TOP_QUESTIONS_PER_TAG_SQL = f"""WITH {sql.latest_questions_cte(by_tag=True)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY score DESC NULLS LAST, question_id) AS rank
           FROM latest_q)
SELECT tag, rank::INTEGER AS rank, question_id, score, title FROM ranked WHERE rank <= 5"""

ANSWERS_PER_QUESTION_HISTOGRAM_SQL = f"""WITH {sql.latest_answers_cte()},
qids AS (SELECT DISTINCT question_id FROM questions WHERE question_id IS NOT NULL),
n AS (SELECT q.question_id, count(a.answer_id) AS n_answers
      FROM qids q LEFT JOIN latest_a a ON a.question_id = q.question_id GROUP BY q.question_id)
SELECT n_answers, count(*) AS questions FROM n GROUP BY n_answers"""

OWNER_ACTIVITY_SQL = f"""WITH {sql.latest_questions_cte()}, {sql.latest_answers_cte()},
asked AS (SELECT owner.user_id AS user_id, count(*) AS questions FROM latest_q
          WHERE owner.user_id IS NOT NULL GROUP BY 1),
given AS (SELECT owner.user_id AS user_id, count(*) AS answers,
                 count(*) FILTER (WHERE is_accepted) AS accepted,
                 coalesce(sum(score), 0)::BIGINT AS answer_score
          FROM latest_a WHERE owner.user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.user_id, g.user_id) AS user_id, coalesce(a.questions, 0) AS questions,
       coalesce(g.answers, 0) AS answers, coalesce(g.accepted, 0) AS accepted,
       coalesce(g.answer_score, 0) AS answer_score
FROM asked a FULL OUTER JOIN given g ON a.user_id = g.user_id"""

QUARANTINE_POSTS_SQL = """
SELECT 'question' AS kind, question_id AS post_id, fetched_at, 'null_body' AS reason FROM questions WHERE body IS NULL
UNION ALL SELECT 'question', question_id, fetched_at, 'activity_before_creation' FROM questions
  WHERE last_activity_date < creation_date
UNION ALL SELECT 'question', question_id, fetched_at, 'created_after_fetch' FROM questions
  WHERE creation_date > epoch(fetched_at)
UNION ALL SELECT 'answer', answer_id, fetched_at, 'null_question_id' FROM answers WHERE question_id IS NULL
UNION ALL SELECT 'answer', answer_id, fetched_at, 'null_body' FROM answers WHERE body IS NULL
UNION ALL SELECT 'answer', answer_id, fetched_at, 'activity_before_creation' FROM answers
  WHERE last_activity_date < creation_date
UNION ALL SELECT 'answer', answer_id, fetched_at, 'created_after_fetch' FROM answers
  WHERE creation_date > epoch(fetched_at)"""

LATE_ANSWER_ARRIVALS_SQL = f"""WITH {sql.latest_answers_cte()},
q AS (SELECT question_id, min(fetched_at) AS question_landed_at FROM questions GROUP BY question_id),
a AS (SELECT answer_id, min(fetched_at) AS answer_landed_at FROM answers
      WHERE answer_id IS NOT NULL AND question_id IS NOT NULL GROUP BY answer_id)
SELECT a.answer_id, l.question_id, q.question_landed_at, a.answer_landed_at,
       floor(epoch_us(a.answer_landed_at - q.question_landed_at) / 1000000)::BIGINT AS delay_seconds
FROM a JOIN latest_a l ON l.answer_id = a.answer_id
JOIN q ON q.question_id = l.question_id
WHERE epoch_us(a.answer_landed_at) - epoch_us(q.question_landed_at) > 86400000000"""
