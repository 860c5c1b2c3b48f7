"""Spelling variants: frequent words that differ by one letter, grouped under the most common form.

A word is a set of letters counted with repeats, written as a vector of 64 bits:
one bit stands for the first ``e``, another for the second. One inserted, deleted
or replaced letter changes two bits at most. The bits are cut into four parts, so
two of the parts always agree, and each choice of two parts gives a signature on
which near words meet in an ordinary join.

Common letters would crowd some signatures. One changed letter also leaves the
first or the last half of a word as it was, so each signature is joined with
either half. Bits, then letters, are compared within those groups.
"""

from __future__ import annotations

import itertools
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
#: Every fourth of the 64 bits belongs to one part.
PART_BITS = [sum(1 << b for b in range(p, 64, PARTS)) for p in range(PARTS)]


def words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: each run of Latin letters of each text, with A to Z in lower case. A null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def letter_vector(word: Column) -> Column:
    """A bit for every letter and every repeat of it. Letters may share bits, which only brings words closer."""
    letters = F.array_sort(F.split(word, ""))
    places = F.transform(letters, lambda c, i: F.ascii(c) + 29 * (i - F.array_position(letters, c) + 1))
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    return F.aggregate(places, F.lit(0).cast("long"), lambda bits, place: bits.bitwiseOR(bit(place)))


def _signatures(word: Column, vector: Column) -> Column:
    """Hashes that two words share if they differ by one letter.

    The half to compare is half of the shorter word, so a word of even length
    also takes part with the half of a word one letter shorter.
    """
    n = F.length(word)
    keys = []
    for which, chosen in enumerate(itertools.combinations(PART_BITS, PARTS - 2)):
        mask = sum(chosen)
        bits = vector.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        for half in (F.floor(n / 2), F.floor((n - 1) / 2)):
            half = half.cast("int")
            keys += [F.xxhash64(F.lit(2 * which), bits, half, F.substring(word, F.lit(1), half))]
            keys += [F.xxhash64(F.lit(2 * which + 1), bits, half, F.substring(word, n - half + 1, half))]
    return F.array_distinct(F.array(*keys))


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each pair of words of ``counted(word, n)`` that differ by one letter, in both orders."""
    vector = letter_vector(F.col("word"))
    signed = counted.select("word", "n", vector.alias("vector")).select("word", "n", "vector", F.explode(_signatures(F.col("word"), F.col("vector"))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    close = (
        (F.col("a.signature") == F.col("b.signature"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.bit_count(F.col("a.vector").bitwiseXOR(F.col("b.vector"))) <= 2)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, close).select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow(spark: SparkSession, links: DataFrame, hops: int) -> DataFrame:
    """``(word, root)``: where ``links(word, form)`` lead from each word in up to ``hops`` steps. Each round doubles the steps."""
    reached = links.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, hops))))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        reached = cut_lineage(spark, reached.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
    return reached


def group_variants(spark: SparkSession, words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each frequent word of ``words(word)``, one row per occurrence.

    A word counts from ``min_length`` letters and ``min_count`` occurrences on.
    Its form is the most frequent word that differs by one inserted, deleted or
    replaced letter (ties: the first in code-point order), if that is at least
    ``ratio`` times as frequent; else null. ``root`` is where the forms lead in
    the end. Null words are ignored; without frequent words the result is empty.
    """
    counted = cut_lineage(spark, words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    judged = cut_lineage(
        spark,
        counted.join(best, "word", "left").select(
            "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
        ),
    )
    # Each step leads to a word that is ``ratio`` times as frequent, so the counts bound the steps.
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = follow(spark, judged.where("form is not null").select("word", "form"), math.ceil(math.log(most, ratio)))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
