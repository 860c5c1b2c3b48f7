"""The related-question graph from links in post bodies, its components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text
from corpusmill.operators import graph, revisions
from corpusmill.plans import sql
from corpusmill.sources.tables import read_table


def _link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source_question_id, body)`` of every newest question and answer."""
    latest_q = revisions.latest_questions(read_table(spark, data_dir, "questions"))
    latest_a = revisions.latest_answers(read_table(spark, data_dir, "answers"))
    return latest_q.select(F.col("question_id").alias("source_question_id"), "body").unionByName(
        latest_a.select(F.col("question_id").alias("source_question_id"), "body")
    )


def question_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source, target) question links with their number of occurrences."""
    hrefs = _link_sources(spark, data_dir).select("source_question_id", F.explode(text.anchor_hrefs("body")).alias("href"))
    targets = hrefs.select("source_question_id", text.linked_question_id(F.col("href")).alias("target_question_id"))
    return (
        targets.where(
            F.col("target_question_id").isNotNull() & (F.col("target_question_id") != F.col("source_question_id"))
        )
        .groupBy("source_question_id", "target_question_id")
        .agg(F.count("*").alias("n_links"))
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_links(spark, data_dir).select(
        F.col("source_question_id").alias("src"), F.col("target_question_id").alias("dst")
    )


def linked_question_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked question with its component (smallest id) and component size."""
    comps = graph.connected_components(spark, _edges(spark, data_dir))
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("question_id"), F.col("component").alias("component_id"), "component_size"
    )


def question_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every question on the link graph."""
    ranks = graph.pagerank(spark, _edges(spark, data_dir))
    return ranks.select(F.col("node").alias("question_id"), "rank")


QUESTION_LINKS_SQL = f"""WITH {sql.latest_questions_cte()}, {sql.latest_answers_cte()},
src AS (SELECT question_id AS s, body FROM latest_q UNION ALL SELECT question_id, body FROM latest_a),
hrefs AS (SELECT s, unnest(regexp_extract_all(body, '<a\\s[^>]*?\\bhref\\s*=\\s*["'']([^"'']*)["'']', 1, 'is')) AS href FROM src),
t AS (SELECT s, CAST(regexp_extract(href,
        '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?/questions/([0-9]+)(?:/[^?#]*)?(?:[?#].*)?$', 1) AS VARCHAR) AS d FROM hrefs)
SELECT s AS source_question_id, CAST(d AS BIGINT) AS target_question_id, count(*) AS n_links
FROM t WHERE d <> '' AND CAST(d AS BIGINT) <> s GROUP BY 1, 2"""
