"""Keyword retrieval over the corpus: postings, BM25 ranking, evaluation and chunks.

Scoring follows BM25 (Robertson and Zaragoza, 2009): a document's score sums,
over the distinct query terms it contains,
``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len))``
with ``k1 = 1.2`` and ``b = 0.75``. ``N`` and ``avg_len`` cover documents with
at least one token.

For ranking, the documents are dealt into shares. A task adds up what the terms
of each query bring to the documents of one share and hands on only the best of
them, so what is written grows with the ranks and not with the matching
documents. Identical query texts (the same distinct tokens) are ranked once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions import text
from corpusmill.sources.tables import stored

K1 = 1.2
B = 0.75

# Postings and queries that meet in one task.
SHARE_POSTINGS, BLOCK_QUERIES = 4_000_000, 100_000
# Parts of a share whose best documents tell what the top must reach.
LANES = 64
# Scores within a rounding step of the floor still count.
MARGIN = 1e-5


def corpus_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)``: plain-text title and both bodies joined by newlines, nulls skipped."""
    return docs.select(
        F.col("question_id").alias("doc_id"),
        text.plain_corpus_text("title", "question_body", "response_body").alias("text"),
    )


def tokenized(corpus: DataFrame) -> DataFrame:
    """``(doc_id, tokens)`` for documents with at least one token."""
    return corpus.select("doc_id", text.tokens("text").alias("tokens")).where(F.size("tokens") > 0)


def term_counts(tokens: Column | str) -> Column:
    """The distinct tokens of each document with their number, as ``array<struct<term, tf>>``."""

    @F.arrow_udf("array<struct<term: string, tf: int>>")
    def counted(lists: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(lists), 1_000):
            some = lists[at : at + 1_000]
            terms = some.flatten().dictionary_encode()
            size = max(1, len(terms.dictionary))
            docs = np.repeat(np.arange(len(some)), some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            found, counts = np.unique(docs * size + terms.indices.to_numpy(zero_copy_only=False), return_counts=True)
            ends = np.searchsorted(found, np.arange(len(some) + 1) * size).astype("int32")
            pairs = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(found % size)), pa.array(counts.astype("int32"))], ["term", "tf"])
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pairs))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("term", pa.string()), ("tf", pa.int32())])))

    return counted(tokens)


def build_index(corpus: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, tf, doc_len)`` of a corpus with one row per document.

    Each document's terms are counted where it is, so no posting is shuffled.
    """
    # Documents without terms leave only after the split: a filter before it, which a plain explode implies, would split every text twice.
    docs = corpus.select("doc_id", text.tokens("text").alias("tokens"))
    counted = docs.select("doc_id", F.size("tokens").alias("doc_len"), term_counts("tokens").alias("terms"))
    return counted.select("doc_id", "doc_len", F.inline_outer("terms")).where("term is not null").select("term", "doc_id", "tf", "doc_len")


def collection_stats(index: DataFrame) -> tuple[int, float]:
    """``(N, avg_len)`` over documents with a token; two numbers reach the driver.

    The term counts of a document add up to its length, so their shares of it
    count every document once, without bringing its postings together.
    """
    row = index.agg(F.sum(F.col("tf") / F.col("doc_len")).alias("n"), F.sum("tf").alias("tokens")).first()
    n = round(row["n"] or 0)
    return n, row["tokens"] / n if n else 0.0


def query_key(tokens: Column) -> Column:
    """The sorted distinct tokens of a query, joined: equal keys rank equally."""
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def weighted_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, doc_id, part)`` for the postings of ``terms(term)``: what each term adds to a document's score."""
    n_docs, avg_len = collection_stats(index)
    # Stored, so that Spark knows how few terms there are and leaves the postings where they are.
    frequencies = stored(index.sparkSession, index.groupBy("term").agg(F.count("*").alias("df")).join(terms, "term", "left_semi"), "frequencies")
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("doc_len") / F.lit(avg_len))
    return index.join(frequencies, "term").select("term", "doc_id", (idf * F.col("tf") * F.lit(K1 + 1) / (F.col("tf") + norm)).alias("part"))


def candidates(q_terms: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """``(q, doc_id, score)``: the best ``k`` documents of every query in each share of the documents, scores rounded to 6 decimals.

    All postings of a document are in one share. A task adds up the scores of a
    block of queries over one share, and only its best documents leave the task,
    so the matching pairs of query and document are never written or shuffled.
    """
    shares = max(1, -(-postings.count() // SHARE_POSTINGS))
    queries = q_terms.groupBy("q").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    asking = queries.select("q", "terms", part("q", blocks).alias("q_block"), every(shares).alias("q_share"))
    offered = postings.select("term", "doc_id", "part", part("doc_id", shares).alias("share"))
    offered = offered.select("*", every(blocks).alias("block")) if blocks > 1 else offered.withColumn("block", F.lit(0))

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        rows = [(np.array([], "int64"), np.array([], "int64"), np.array([], "float64"))]
        if len(asked) and len(found):
            docs, at = np.unique(found.column("doc_id").to_numpy(), return_inverse=True)
            terms = found.column("term").combine_chunks().dictionary_encode()
            number = {t: i for i, t in enumerate(terms.dictionary.to_pylist())}
            codes = terms.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            ends = np.cumsum(np.bincount(codes, minlength=len(number)))
            at, parts = at[order], found.column("part").to_numpy()[order]
            # Lanes of documents: the k-th best of their maxima is a floor that the top k reach.
            width = -(-len(docs) // LANES)
            scores, common = np.zeros(width * LANES), {}
            for q, words in zip(asked.column("q").to_pylist(), asked.column("terms").to_pylist()):
                known = [number[w] for w in words if w in number]
                if not known:
                    continue
                scores[:] = 0.0
                for t in known:
                    here = slice(ends[t - 1] if t else 0, ends[t])
                    if t not in common and here.stop - here.start > len(docs) // 4:
                        common[t] = np.zeros(len(scores))
                        common[t][at[here]] = parts[here]
                    if t in common:
                        scores += common[t]
                    else:
                        scores[at[here]] += parts[here]
                floor = np.sort(scores.reshape(LANES, width).max(axis=1))[-k] if k <= LANES else 0.0
                top = np.flatnonzero(scores >= floor - MARGIN) if floor > MARGIN else np.flatnonzero(scores)
                rounded = np.round(scores[top], 6)
                first = np.lexsort((top, -rounded))[:k]
                rows.append((np.full(len(first), q), docs[top[first]], rounded[first]))
        return pa.table([np.concatenate(c) for c in zip(*rows)], ["q", "doc_id", "score"])

    pairs = asking.groupBy("q_share", "q_block").cogroup(offered.groupBy("share", "block"))
    return pairs.applyInArrow(best, "q long, doc_id long, score double")


def rank(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` documents per ``(query_id, query)`` row: ``query_id, rank, doc_id, score``.

    Scores are rounded to 6 decimals before ordering; ties go to the lower
    ``doc_id``. Queries without tokens give no rows.
    """
    spark = index.sparkSession
    q = queries.select("query_id", text.tokens("query").alias("tokens")).where(F.size("tokens") > 0)
    q = q.withColumn("qkey", query_key(F.col("tokens")))
    # A number stands for each distinct query, as long texts would weigh down every later shuffle.
    distinct = q.select("qkey", F.array_distinct("tokens").alias("terms")).dropDuplicates(["qkey"])
    numbered = stored(spark, distinct.withColumn("q", F.monotonically_increasing_id()), "queries")
    q_terms = numbered.select("q", F.explode("terms").alias("term"))
    postings = weighted_postings(index, q_terms.select("term").distinct())
    scored = candidates(q_terms, postings, k)
    order = Window.partitionBy("q").orderBy(F.desc("score"), F.asc("doc_id"))
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return q.select("query_id", "qkey").join(numbered.select("qkey", "q"), "qkey").join(top, "q").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"
    )


def chunk(corpus: DataFrame, size: int = 200, keep: Sequence[str] = ()) -> DataFrame:
    """Fixed-size token passages ``(doc_id, chunk_index, n_tokens, text)`` without overlap, with the columns ``keep`` of their document.

    A document's text is cut before its rows part, so that no passage carries all of it.
    Documents without tokens leave afterwards, as a filter on passages would cut every text twice.
    """
    parts = F.posexplode_outer(text.token_passages("text", size)).alias("chunk_index", "part")
    spaces = F.length("part") - F.length(F.replace("part", F.lit(" "), F.lit("")))
    return corpus.select("doc_id", *keep, parts).where("part is not null").select(
        "doc_id", *keep, "chunk_index", (spaces + 1).alias("n_tokens"), F.col("part").alias("text")
    )


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term, counted with partial aggregation."""
    return corpus.select(F.explode(F.array_distinct(text.tokens("text"))).alias("term")).groupBy("term").agg(
        F.count("*").alias("df")
    )
