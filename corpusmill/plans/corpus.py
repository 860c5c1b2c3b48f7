"""Corpus jobs for the knowledge base: index, search, evaluation, chunks and statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text
from corpusmill.operators import documents as docs_ops
from corpusmill.operators import posts as post_ops
from corpusmill.operators import retrieval, vectors
from corpusmill.operators.passages import PassageStore
from corpusmill.plans import clean
from corpusmill.sources.tables import cut_lineage, landed_after, landed_by, read_table, stored, table_path, work_folder

TOP_K = 5
CHUNK_TOKENS = 200
TOP_TERMS = 100
# Resamples of the probes, and the chances that a Poisson number of mean 1 is at most 0, 1, 2 and so on.
RESAMPLES = 1_000
POISSON_LIMITS = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(10)]
# Numbers in a stored passage or query vector, and the share of groups that a search among them visits.
VECTOR_NUMBERS = 64
VISITED_SHARE = 0.1


def merged_corpus(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """``(doc_id, text)`` over the merged documents of all tags."""
    questions = landed_by(read_table(spark, data_dir, "questions"), cutoff)
    answers = landed_by(read_table(spark, data_dir, "answers"), cutoff)
    return retrieval.corpus_text(docs_ops.merge_by_question(clean.all_tag_documents(questions, answers)))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term postings of the merged corpus."""
    return retrieval.build_index(merged_corpus(spark, data_dir))


def run_build_index(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the postings as a Parquet table, clustered by term for lookups; a common term spans several files."""
    build_index(spark, data_dir).repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.mode("overwrite").parquet(path)


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probes").select(F.col("probe_id").alias("query_id"), "query", "target_question_id")


def search_top_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The BM25 top ``k`` documents for every probe."""
    index = stored(spark, build_index(spark, data_dir), "index")
    ranked = retrieval.rank(index, _probes(spark, data_dir), k)
    return ranked.select(F.col("query_id").alias("probe_id"), "rank", "doc_id", "score")


def evaluate_retrieval(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Hit rate and mean reciprocal rank of each probe's target, before and after the new rows."""
    probes = _probes(spark, data_dir).where(
        F.col("target_question_id").isNotNull() & (F.size(text.tokens("query")) > 0)
    )
    results = []
    for name, cutoff in [("before", clean.DEFAULT_CUTOFF), ("after", None)]:
        index = stored(spark, retrieval.build_index(merged_corpus(spark, data_dir, cutoff)), "index")
        ranked = retrieval.rank(index, probes, k)
        hits = ranked.join(
            probes.select("query_id", F.col("target_question_id").alias("doc_id")), ["query_id", "doc_id"]
        ).select("query_id", "rank")
        per_probe = probes.select("query_id").join(hits, "query_id", "left")
        results.append(
            per_probe.agg(
                F.count("*").alias("probes"),
                F.count("rank").alias("hits"),
                F.coalesce(F.avg(F.when(F.col("rank").isNotNull(), 1.0 / F.col("rank")).otherwise(0.0)), F.lit(0.0)).alias("mrr"),
            ).select(
                F.lit(name).alias("corpus"),
                "probes",
                "hits",
                F.when(F.col("probes") > 0, F.col("hits") / F.col("probes")).alias("hit_rate"),
                "mrr",
            )
        )
    return results[0].unionByName(results[1])


def retrieval_change(spark: SparkSession, data_dir: str, k: int = TOP_K, resamples: int = RESAMPLES) -> DataFrame:
    """How much the rows landed after the cutoff change retrieval, with 95 % intervals.

    Returns ``metric, before, after, difference, low, high`` for the hit rate and
    the mean reciprocal rank. A paired bootstrap gives the intervals: each resample
    weighs every probe by a Poisson number, the same before and after, so the
    chance choice of probes is told from a change of the corpus. Without probes
    the result is empty.
    """
    probes = _probes(spark, data_dir).where(F.col("target_question_id").isNotNull() & (F.size(text.tokens("query")) > 0))
    scores = probes.select("query_id")
    for name, cutoff in [("before", clean.DEFAULT_CUTOFF), ("after", None)]:
        index = stored(spark, retrieval.build_index(merged_corpus(spark, data_dir, cutoff)), "index")
        hits = retrieval.rank(index, probes, k).join(probes.select("query_id", F.col("target_question_id").alias("doc_id")), ["query_id", "doc_id"])
        scores = scores.join(hits.select("query_id", (1.0 / F.col("rank")).alias(name)), "query_id", "left").fillna(0.0, [name])
    scores = stored(spark, scores, "scores")

    # Resample 0 weighs every probe once: it is the measurement itself.
    uniform = (F.xxhash64("query_id", "resample") / F.lit(2.0**64)) + 0.5
    weight = F.when(F.col("resample") == 0, 1).otherwise(sum((uniform > limit).cast("int") for limit in POISSON_LIMITS))
    weighted = scores.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample")).withColumn("w", weight)
    metrics = {"hit_rate": lambda c: (F.col(c) > 0).cast("double"), "mrr": F.col}
    sums = weighted.groupBy("resample").agg(
        F.sum("w").alias("n"), *[F.sum(F.col("w") * of(c)).alias(f"{m}_{c}") for m, of in metrics.items() for c in ("before", "after")]
    ).where("n > 0")
    rows = sums.select("resample", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), *[(F.col(f"{m}_{c}") / F.col("n")).alias(c) for c in ("before", "after")]) for m in metrics])))
    measured = lambda c: F.max(F.when(F.col("resample") == 0, c))
    bound = lambda p: F.percentile(F.when(F.col("resample") > 0, F.col("after") - F.col("before")), p)
    return rows.groupBy("metric").agg(
        measured(F.col("before")).alias("before"), measured(F.col("after")).alias("after"),
        measured(F.col("after") - F.col("before")).alias("difference"), bound(0.025).alias("low"), bound(0.975).alias("high"),
    )


def model_test_set(spark: SparkSession, data_dir: str, path: str | None = None, k: int = TOP_K) -> DataFrame:
    """What a language model is asked with and without the corpus: each probe, its context and the answer expected.

    The context holds the texts of the ``k`` documents that search ranks first.
    The set is written to ``path`` with one JSON object per probe, then read back.
    """
    path = path or f"{work_folder(spark, 'model-test-set')}/probes"
    merged = docs_ops.merge_by_question(clean.clean_all_tags(spark, data_dir))
    plain = merged.select(F.col("question_id").alias("doc_id"), *[text.html_to_text(c).alias(c) for c in ("title", "question_body", "response_body")])
    docs = stored(spark, plain.select("doc_id", F.concat_ws("\n", "title", "question_body", "response_body").alias("text"), F.col("response_body").alias("answer")), "corpus")

    probes = _probes(spark, data_dir).where(F.size(text.tokens("query")) > 0)
    # Stored, so that Spark knows how few rows there are and leaves the texts where they are.
    ranked = stored(spark, retrieval.rank(stored(spark, retrieval.build_index(docs), "index"), probes, k), "ranked")
    found = F.array_sort(F.collect_list(F.struct("rank", "doc_id", "text")))
    contexts = ranked.join(docs.select("doc_id", "text"), "doc_id").groupBy("query_id").agg(found.alias("found"))
    answers = docs.select(F.col("doc_id").alias("target_question_id"), F.col("answer").alias("expected_answer"))
    tests = probes.join(contexts, "query_id", "left").join(answers, "target_question_id", "left").select(
        F.col("query_id").alias("probe_id"),
        "query",
        F.coalesce(F.col("found.doc_id"), F.array().cast("array<bigint>")).alias("context_ids"),
        F.coalesce(F.array_join("found.text", "\n\n"), F.lit("")).alias("context"),
        "expected_answer",
    )
    tests.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(tests.schema).json(path)


def chunk_documents(spark: SparkSession, data_dir: str, size: int = CHUNK_TOKENS) -> DataFrame:
    """Fixed-size token passages of the merged corpus."""
    return retrieval.chunk(merged_corpus(spark, data_dir), size)


def questions_touched_after(questions: DataFrame, answers: DataFrame, cutoff: str) -> DataFrame:
    """Ids of the questions whose document may differ through rows landed after ``cutoff``.

    An answer that landed again may have moved, so the questions that it belonged
    to before count too.
    """
    landed = landed_after(answers, cutoff).select("answer_id").distinct()
    touched = answers.select("answer_id", "question_id").join(landed, "answer_id", "left_semi").select("question_id")
    return touched.union(landed_after(questions, cutoff).select("question_id")).where("question_id is not null").distinct()


def refresh_passages(spark: SparkSession, data_dir: str, store: PassageStore, since: str) -> str:
    """Update a passage store with the rows landed after ``since``; returns the name of the run.

    Only the documents that these rows touch are built and compared.
    """
    questions, answers = read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "answers")
    touched = cut_lineage(spark, questions_touched_after(questions, answers, since))
    wanted = questions.join(touched, "question_id", "left_semi")
    docs = docs_ops.merge_by_question(clean.all_tag_documents(wanted, post_ops.answers_ever_to(answers, wanted)))
    return store.refresh(retrieval.corpus_text(docs), touched.withColumnRenamed("question_id", "doc_id"))


def refresh_knowledge_base(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the passages of the corpus as of the cutoff, refresh them with all later rows, and read them back."""
    store = PassageStore(spark, root or work_folder(spark, "passages"), CHUNK_TOKENS)
    store.refresh(merged_corpus(spark, data_dir, clean.DEFAULT_CUTOFF))
    return store.passages(refresh_passages(spark, data_dir, store, clean.DEFAULT_CUTOFF))


def corpus_stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: documents, total and average tokens, and the largest document."""
    docs = clean.clean_all_tags(spark, data_dir)
    n = F.size(text.tokens(text.plain_corpus_text("title", "question_body", "response_body")))
    return docs.select("tag", n.alias("n")).groupBy("tag").agg(
        F.count("*").alias("documents"),
        F.sum("n").cast("bigint").alias("tokens"),
        (F.sum("n") / F.count("*")).alias("avg_tokens"),
        F.max("n").cast("bigint").alias("max_tokens"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str, n: int = TOP_TERMS) -> DataFrame:
    """The ``n`` terms found in the most documents.

    Document frequencies are exact (a partial aggregation per term), which is
    within any error bound; the top ``n`` is a per-partition top-n merged on
    one task, so no full sort happens.
    """
    dfs = retrieval.document_frequencies(merged_corpus(spark, data_dir))
    return dfs.orderBy(F.desc("df"), F.asc("term")).limit(n).select("term", F.col("df").alias("df_estimate"))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-length hashed bag-of-words vector per corpus chunk."""
    chunks = chunk_documents(spark, data_dir)
    return chunks.select("doc_id", "chunk_index", vectors.hashed_vector(F.col("text")).alias("vector"))


def dense_search_top_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` chunks most similar to each probe by cosine.

    Hashed words form no groups that a short probe could pick from, so every
    group is visited.
    """
    probes = (
        read_table(spark, data_dir, "probes")
        .select("probe_id", text.tokens("query").alias("tokens"))
        .where(F.size("tokens") > 0)
        .select("probe_id", vectors.hashed_vector(F.col("tokens")).alias("vector"))
    )
    return vectors.search(probes, embed_documents(spark, data_dir), k)


def dense_search_top_k_recall(spark: SparkSession, data_dir: str, k: int = TOP_K, visited: float = VISITED_SHARE) -> DataFrame:
    """What vector search finds for each query vector when it visits a share of the groups, against all of them.

    Vectors without a direction are left out: missing or infinite numbers, a
    wrong length, or all zeros.
    """

    def directions(table: str) -> DataFrame:
        rows = spark.read.parquet(table_path(data_dir, table)).where(vectors.is_direction(F.col("vector"), VECTOR_NUMBERS))
        return rows.withColumn("vector", vectors.unit_vector(F.col("vector")))

    queries = directions("query_vectors").withColumnRenamed("query_id", "probe_id")
    passages = directions("passage_vectors").select(F.col("passage_id").alias("doc_id"), F.lit(0).alias("chunk_index"), "vector")

    def ids(share: float, name: str) -> DataFrame:
        found = vectors.search(queries, passages, k, visited=share, decimals=6)
        ranked = F.array_sort(F.collect_list(F.struct("rank", "doc_id")))
        return found.groupBy("probe_id").agg(ranked["doc_id"].alias(name))

    both = queries.select("probe_id").join(ids(1.0, "exact_ids"), "probe_id", "left").join(ids(visited, "found_ids"), "probe_id", "left")
    exact, found = (F.coalesce(c, F.array().cast("array<bigint>")) for c in ("exact_ids", "found_ids"))
    share = F.when(F.size(exact) > 0, F.size(F.array_intersect(exact, found)) / F.size(exact))
    return both.select(F.col("probe_id").alias("query_id"), exact.alias("exact_ids"), found.alias("found_ids"), share.alias("recall"))
