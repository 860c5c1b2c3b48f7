"""Personal data in texts: fixed patterns, and a classifier taught by labelers that vote.

Emails, IP addresses, payment cards and phone numbers in their usual form are
found by patterns and always reported. Looser candidates (phone numbers without
a country code, spelled-out email addresses) are judged by labelers that look at
their form, at lists of known codes, and at the words before them. How far each
labeler can be trusted is estimated from how they agree over all documents, and
the estimates train the classifier that admits candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser forms, by kind.
LOOSE = {
    "email": re.compile(r"\b[\w.%+-]{1,64}(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,4}\b", re.IGNORECASE),
    "phone": re.compile(r"(?<![\w+.(-])(?:00[1-9][0-9]{0,2}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])"),
}
#: Words before a span that speak for it.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|correo|courriel|kontakt)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|host|server|address|login)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|credit|karte|carte|tarjeta)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|call|fax|mobile|telefon|t\xe9l\xe9phone|tel\xe9fono)\b", re.IGNORECASE),
}
#: Top-level domains in common use.
TOP_LEVEL = frozenset("com org net edu gov io de fr es uk eu info".split())
BEFORE = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards, so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", end if domain else at + 1)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the usual forms: leftmost matches that do not overlap within a kind, in order."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_small, m[0].split(".")))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates beside the base spans; of two that overlap, the first."""
    found = sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text))
    kept, i, end = [], 0, 0
    for start, kind, stop in found:
        while i < len(base) and base[i][2] <= start:
            i += 1
        if start >= end and all(stop <= b[0] or b[2] <= start for b in base[i : i + 8]):
            kept.append((start, kind, stop))
            end = stop
    return kept


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int]:
    """What the labelers for form, known codes and context say: 1 for, 0 against, 2 nothing."""
    span = text[start:end]
    digits = _digits(span)
    if KINDS[kind] == "email":
        last = re.split(r"[\W_]+", span)[-1].lower()
        form, listed = int(last.isalpha() and 2 <= len(last) <= 6 and not re.search(" (?:at|dot) ", span)), int(last in TOP_LEVEL)
    elif KINDS[kind] == "phone":
        form, listed = int(9 <= len(digits) <= 15), int(digits[-10:-9] not in ("0", "1") and digits[-7:-6] not in ("0", "1"))
    elif KINDS[kind] == "card":
        form, listed = int(len(digits) in (15, 16)), int(digits[0] in "3456")
    else:
        form, listed = int(len(digits) >= 7), int(span.split(".")[0] not in ("0", "127", "255"))
    return form, listed, 1 if CONTEXT[KINDS[kind]].search(text, max(0, start - BEFORE), start) else 2


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    Expectation-maximisation over (labeler, vote) reliabilities, with the votes
    independent given the truth. Labelers start out as better than chance.
    """
    told = np.stack([patterns == v for v in (0, 1, 2)], axis=2)
    rates = np.array([[[0.7, 0.2, 0.1], [0.2, 0.7, 0.1]]] * patterns.shape[1])  # labeler, truth, vote
    prior = np.array([0.5, 0.5])
    for _ in range(rounds):
        likely = np.log(prior) + np.einsum("plv,ltv->pt", told, np.log(rates))
        truth = np.exp(likely - likely.max(axis=1, keepdims=True))
        truth /= truth.sum(axis=1, keepdims=True)
        weighed = truth * counts[:, None]
        prior = (weighed.sum(axis=0) + 1) / (counts.sum() + 2)
        rates = np.einsum("plv,pt->ltv", told, weighed) + np.array([[2.0, 0.5, 1.0], [0.5, 2.0, 1.0]])
        rates /= rates.sum(axis=2, keepdims=True)
    return truth[:, 1]


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic regression on soft labels; returns the probability of each row of ``features``."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        y = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (share * y * (1 - y))[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (share * (y - target)) + 1e-3 * w)
        if np.abs(x.T @ (share * (y - target)) + 1e-3 * w).max() < 1e-9:
            break
    return 1 / (1 + np.exp(-x @ w))


def _code(kind: int, vote: tuple[int, int, int]) -> int:
    return kind * 27 + vote[0] * 9 + vote[1] * 3 + vote[2]


def admitted(patterns: list[tuple[int, int]]) -> list[int]:
    """Codes of kind and votes whose spans the classifier takes for personal data, from ``(code, count)``."""
    if not patterns:
        return []
    codes, counts = np.array(patterns).T
    seen = np.stack([codes % 27 // 9, codes % 9 // 3, codes % 3], axis=1)
    target = estimate(seen, counts.astype(float))
    features = np.hstack([*(seen[:, [i]] == v for i in range(3) for v in (0, 1)), codes[:, None] // 27 == np.arange(len(KINDS))]).astype(float)
    return [int(c) for c, p in zip(codes, train_classifier(features, target, counts.astype(float))) if p >= 0.5]


SPANS = "array<struct<start: long, kind: int, end: long, code: int>>"


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for each row of ``docs``.

    Counts and digest cover the base spans, ``spans`` adds what the classifier
    admits. Spans read ``kind:start:end`` in code points, end exclusive, in order
    of start and then kind. A null text counts as empty; repeated rows are
    searched each; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("code", pa.int32())]))
        for batch in batches:
            found = ([], [])
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                for out, spans in zip(found, (base, loose_spans(text, base))):
                    out.append([{"start": s, "kind": k, "end": e, "code": _code(k, votes(text, s, k, e))} for s, k, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(f, kind) for f in found)], ["doc_id", "base", "loose"])

    spans = cut_lineage(spark, docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, base {SPANS}, loose {SPANS}"))
    # One row for each kind and set of votes: 108 at most.
    seen = spans.select(F.explode(F.concat("base", "loose")).alias("span")).groupBy("span.code").count().collect()
    good = F.array(*map(F.lit, admitted(sorted(map(tuple, seen))))).cast("array<int>")

    names = F.array(*map(F.lit, KINDS))
    written = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    every = F.array_sort(F.concat("base", F.filter("loose", lambda s: F.array_contains(good, s["code"]))))
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(every).alias("spans"))
