"""Packing documents into sequences of bounded length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.words import vocabulary

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END = (1).to_bytes(4, "little")


def cut_into_pieces(docs: DataFrame, tokenizer: str, max_tokens: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end mark, cut only where longer than a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.ids(text.as_py() or "") + END
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def vector_best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item.

    An item of length n takes (n, 1, n * n) of a bin's tokens, documents and
    attention cost. Longest first, each goes to the open bin where it fits in
    every dimension and leaves the smallest weighted norm of residual
    capacities, or to a new bin.
    """
    need = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacities
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.ones((len(lengths), 3))
    filled = np.zeros(len(lengths), np.int64)
    still_open = np.zeros(0, np.int64)
    least, used, slack = need[order[-1]] if len(order) else 0, 0, 1e-12
    for n, i in enumerate(order):
        after = left[still_open] - need[i]
        fits = (after >= -slack).all(axis=1)
        if fits.any():
            to = still_open[np.argmin(np.where(fits, (after * after) @ weights, np.inf))]
        else:
            to, used = used, used + 1
            still_open = np.append(still_open, to)
        bins[i], offsets[i] = to, filled[to]
        left[to] -= need[i]
        filled[to] += lengths[i]
        if (left[to] < least - slack).any():  # not even the shortest item fits
            still_open = still_open[still_open != to]
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 4096,
    max_documents: int = 4096,
    max_attention: int = 4096 * 4096,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    group_documents: int = 8192,
) -> DataFrame:
    """Pack all documents into few sequences; one row per piece with its ``sequence_id`` and gapless ``offset``.

    ``max_attention`` bounds the sum of squared piece lengths in a sequence.
    Pieces are dealt by hash into groups of about ``group_documents``, each
    packed by one task, so a group's last sequence is the only cost of the
    split and no group grows with the data.

    A null text packs as empty (its end mark alone); repeated rows and ids are
    packed each; other columns are ignored.
    """
    if max_attention < max_tokens * max_tokens or max_documents < 1:
        raise ValueError("a full piece must fit into a sequence")
    groups = max(1, -(-docs.count() // group_documents))
    capacities = np.array([max_tokens, max_documents, max_attention], float)
    importance = np.array(weights)

    def fill(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = vector_best_fit(lengths, capacities, importance)
        group = table.column("packing_group").to_numpy()[0]
        out = table.drop_columns(["packing_group"])
        return out.append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets))

    pieces = cut_into_pieces(docs, tokenizer, max_tokens)
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(fill, PIECES + ", sequence_id long, offset long")
