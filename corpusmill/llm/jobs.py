"""Each operation applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import exact_dedup, knn, mixing, near_duplicates, packing, personal_data, repeated_passages, token_counts, toxicity, url_rules, warc
from corpusmill.llm.shipping import ship_library
from corpusmill.sources.tables import work_folder

#: Host and path that a rule fits, and what it says.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the equal texts stays."""
    return exact_dedup.find_repeats(spark, _table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token counts of each document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.find_personal_data(spark, _table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = knn.scaled_vectors(_table(spark, data_dir, "embeddings"))
    return knn.top_k(spark, vectors, F.col("vec_id") % 50 == 0)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_documents(docs, toxicity.learn(docs, _table(spark, data_dir, "labels")))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates.find_near_duplicates(spark, _table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeated_passages.remove_repeated_passages(spark, _table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold for each page, after writing and reading them."""
    folder = work_folder(spark, "archives")
    warc.write_archives(spark, _table(spark, data_dir, "pages"), folder)
    return warc.page_records(warc.read_archives(spark, folder, payloads=False))
