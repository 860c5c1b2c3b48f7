"""Toxicity of whole documents by a recurrent network over overlapping windows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm import recurrent

WINDOW, STRIDE = 32, 24
#: Labelled documents that the network learns from, half of each label at most, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 4_000, 20_000
KNOWN_WORDS = 20_000
REJECT = 0.7
#: Characters scored at once, which bounds a worker's memory; a longer document goes alone.
CHARS_AT_ONCE = 4_000_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


@dataclass
class Model:
    known: dict[str, int]
    parameters: dict[str, np.ndarray] | None


def _windows(n_words: int) -> np.ndarray:
    """Where windows begin: every STRIDE words, the last at the end of the text."""
    return np.append(np.arange(0, max(0, n_words - WINDOW), STRIDE), max(0, n_words - WINDOW))


class _Batch:
    """Words of some texts as numbers of distinct words, and their windows."""

    def __init__(self, model: Model, texts: list[str]):
        split = [t.lower().split() for t in texts]
        number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        cores = [EDGES.sub("", w) for w in number] + [""]  # the last one fills up short texts
        self.known = np.array([model.known.get(w, 0) for w in cores])
        self.codes, self.begins = recurrent.char_codes(cores)
        flat = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = [len(words) for words in split]
        starts = np.cumsum([0, *sizes])
        begins = [_windows(n) if n else np.zeros(0, np.int64) for n in sizes]
        self.doc = np.repeat(np.arange(len(texts)), [len(b) for b in begins])
        at = (np.concatenate([b + s for b, s in zip(begins, starts)]) if texts else np.zeros(0, np.int64))[:, None] + np.arange(WINDOW)
        self.there = at < starts[1:][self.doc][:, None]
        flat = np.append(flat, len(number))
        self.windows = np.where(self.there, flat[np.minimum(at, len(flat) - 1)], len(number)).astype(np.int64)


def _score(model: Model, texts: list[str]) -> np.ndarray:
    """Highest window of each text; a text without words scores 0."""
    scores = np.zeros(len(texts))
    if model.parameters is None:
        return scores
    batch = _Batch(model, texts)
    inputs = recurrent.word_inputs(model.parameters, batch.known, batch.codes, batch.begins)
    full = batch.there.all(axis=1)
    for whole in (True, False):
        own = np.flatnonzero(full == whole)
        for part in np.split(own, range(4096, len(own), 4096)):
            if len(part):
                y = recurrent.forward(model.parameters, inputs, batch.windows[part], None if whole else batch.there[part])
                np.maximum.at(scores, batch.doc[part], y)
    return scores


def _evidence(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Frequent words with their log odds by label, or 0 where chance explains the difference.

    Words count over distinct pairs with the word before, so that copies of a
    text count once. With so many words some are one-sided by chance: the odds
    stand only if the counts are less likely than one in the number of words.
    """
    counts = (Counter(), Counter())
    for label in (0, 1):
        pairs = set()
        for text in (t for t, x in zip(texts, toxic) if x == label):
            words = [EDGES.sub("", w) for w in text.lower().split()]
            pairs.update(zip(["", *words], words))
        counts[label].update(w for _, w in pairs if w)
    total = counts[0] + counts[1]
    words = [w for w, _ in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:KNOWN_WORDS]]
    if not words:
        return {}
    clean, bad = (np.array([c[w] for w in words], float) for c in counts)
    n = clean + bad
    usual = (sum(counts[1].values()) + 1) / (sum(total.values()) + 2)
    share = np.clip(bad / n, 1e-9, 1 - 1e-9)
    surprise = n * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
    odds = np.log((bad + 0.3) / usual) - np.log((clean + 0.3) / (1 - usual))
    return dict(zip(words, np.where(surprise > np.log(len(total)), odds, 0).tolist()))


def fit_network(texts: list[str], toxic: np.ndarray, seed: int = 5, epochs: int = 6) -> Model:
    """Learn from labelled texts.

    Only some windows of a toxic text are toxic: those whose words carry the
    most evidence stand for it. Of a clean text, the window that looks worst and
    one more do, and after the first fit those that the network finds worst.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return Model({}, None)
    odds = _evidence(texts, toxic)
    model = Model({w: i + 1 for i, w in enumerate(odds)}, None)
    weight = np.array([0.0, *odds.values()], np.float32)
    model.parameters = recurrent.new_parameters(weight / 4, seed)
    batch = _Batch(model, texts)
    rng = np.random.default_rng(seed)
    strong = np.where(weight > 2, weight, 0)[batch.known][batch.windows].sum(axis=1)
    label = toxic[batch.doc]

    def worst(score: np.ndarray) -> np.ndarray:
        order = np.lexsort((rng.random(len(score)), -score, batch.doc))
        return order[np.append(True, np.diff(batch.doc[order]) > 0)] if len(order) else order

    positive = np.flatnonzero((label == 1) & (strong > 0))
    if not len(positive):
        return Model({}, None)
    top = np.zeros(len(texts))
    np.maximum.at(top, batch.doc[positive], strong[positive])
    positive = positive[strong[positive] >= 0.5 * top[batch.doc[positive]]]
    clean = lambda score: (w := worst(score))[label[w] == 0]
    negative = np.union1d(clean(strong), clean(rng.random(len(label))))
    adam = recurrent.Adam(model.parameters)
    for epoch in range(epochs):
        if epoch == epochs // 2:  # look again at what the network gets wrong
            inputs = recurrent.word_inputs(model.parameters, batch.known, batch.codes, batch.begins)
            found = np.concatenate([recurrent.forward(model.parameters, inputs, batch.windows[p], batch.there[p]) for p in np.array_split(np.arange(len(label)), len(label) // 4096 + 1)])
            negative = np.union1d(negative, clean(found))
        each = max(len(positive), len(negative), 1024)
        chosen = rng.permutation(np.concatenate([np.resize(rng.permutation(positive), each), np.resize(rng.permutation(negative), each)]))
        for part in np.array_split(chosen, len(chosen) // 128):
            used, cells = np.unique(batch.windows[part], return_inverse=True)
            ends = np.append(batch.begins[1:], len(batch.codes))
            codes = [batch.codes[batch.begins[w] : ends[w]] for w in used]
            begins = np.cumsum([0, *map(len, codes)])[:-1]
            g, _ = recurrent.gradients(model.parameters, batch.known[used], np.concatenate(codes), begins, cells.reshape(len(part), -1), batch.there[part], label[part].astype(np.float32))
            adam.step(g)
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from a bounded sample of ``labels(doc_id, toxic)`` outside the held-out third, chosen by hashed id."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "toxic").distinct()
    short = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    chosen = [usable.where(F.col("toxic") == x).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE // 2) for x in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # SAMPLE rows at most
    rows = sorted(short.join(ids, short.doc_id == ids.labelled).select("doc_id", "toxic", "text").distinct().collect())
    return fit_network([r.text for r in rows], np.array([r.toxic for r in rows], np.int64))


def _scores(model: Model, column: pa.Array) -> np.ndarray:
    """Scores of a column of texts, a bounded number of characters at a time."""
    texts, scores, size = [], [], 0
    for value in column:
        text = value.as_py() or ""
        if texts and size + len(text) > CHARS_AT_ONCE:
            scores.append(_score(model, texts))
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    return np.concatenate([*scores, _score(model, texts)])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs``: the highest score of any window of the whole text.

    A null text, or one without words, scores 0. Repeated rows are scored each;
    other columns are never read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows that score as toxic, judged and dropped where they are read."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text")) < REJECT))

    return docs.mapInArrow(keep, docs.schema)
