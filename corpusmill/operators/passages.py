"""A stored table of passages that is refreshed document by document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import retrieval
from corpusmill.operators.item_store import ItemStore


class PassageStore(ItemStore):
    """Passages of ``size`` tokens below ``root``. The passages of a document are one item."""

    def __init__(self, spark: SparkSession, root: str, size: int = 200):
        super().__init__(spark, root, "doc_id long", "chunk_index int, n_tokens int, text string")
        self.passage_tokens = size

    def refresh(self, corpus: DataFrame, scope: DataFrame | None = None, until: str | None = None) -> str:
        """Bring the passages of ``corpus(doc_id, text)`` up to date. A document counts as changed when its tokens did."""
        texts = retrieval.tokenized(corpus).select("doc_id", F.array_join("tokens", " ").alias("text"))
        cut = lambda changed: retrieval.chunk(changed, self.passage_tokens, keep=["digest"])
        return super().refresh(texts.withColumn("digest", F.sha2("text", 256)), scope, cut, until)

    def passages(self, run: str | None = None) -> DataFrame:
        """``doc_id, chunk_index, n_tokens, text``, and whether ``run`` wrote the passage (``refreshed``)."""
        return self.items(run)
