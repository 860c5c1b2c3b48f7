"""Token counts of documents, without making their ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusmill.llm.words import SPACED, vocabulary


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    Each distinct pre-token's pieces are counted once and joined to the
    pre-token frequencies of the documents; the sum is the document's count.
    The join happens where the text is read: a table of frequencies would be as
    large as the texts, and the counts take a few bytes, so nothing is shuffled.

    ``tokenizer`` is the path of a byte-level vocabulary file that every worker
    can open. A null text counts as empty (0 tokens); repeated rows are counted
    each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                if words.plain(text):
                    frequencies = Counter(SPACED.findall(text))
                    pieces = map(words.pieces_of.__getitem__, frequencies)
                    counts.append(sum(n * p for n, p in zip(frequencies.values(), pieces)))
                else:
                    counts.append(len(words.tokenizer.encode(text, add_special_tokens=False).ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
