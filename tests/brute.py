"""Plain-Python statements of the rules, used to check the Spark jobs."""

from __future__ import annotations

import json
from collections import defaultdict


def desc_nulls_last(values):
    """Sort key making max() pick the greatest value with nulls lowest."""
    return tuple((v is not None, v) for v in values)


def newest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        o = desc_nulls_last([r[c] for c in order])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def choose(question, answers):
    """The chosen answer: accepted, else highest score (nulls last), else lowest id."""
    acc = question.get("accepted_answer_id")
    for a in answers:
        if acc is not None and a["answer_id"] == acc:
            return a
    return max(answers, key=lambda a: (a["score"] is not None, a["score"] if a["score"] is not None else 0, -a["answer_id"]))


def page_reason(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "no_items"
    if "error_id" in doc:
        return "error_envelope"
    if not isinstance(doc.get("items"), list):
        return "no_items"
    return None


def documents(questions, answers, scope):
    """Documents per scope and question from question and answer dicts."""
    q_order = ["last_activity_date", "title", "body", "accepted_answer_id"]
    a_order = ["last_activity_date", "body", "score", "question_id"]
    lq = newest([q for q in questions if q["question_id"] is not None],
                lambda r: (scope(r), r["question_id"]), q_order)
    la = newest([a for a in answers if a["answer_id"] is not None and a["question_id"] is not None],
                lambda r: (scope(r), r["answer_id"]), a_order)
    by_q = defaultdict(list)
    for (s, _), a in la.items():
        by_q[(s, a["question_id"])].append(a)
    out = {}
    for (s, qid), q in lq.items():
        if (s, qid) in by_q:
            a = choose(q, by_q[(s, qid)])
            out[(s, qid)] = (q["title"], q["body"], a["body"])
    return out


# ---------------------------------------------------------------- text and retrieval

import html as _html  # noqa: E402
import math  # noqa: E402
import re  # noqa: E402

import regex as _regex  # noqa: E402

_DROP = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.I | re.S)
_BREAK = re.compile(r"<br\s*/?>|</(p|div|li|pre|blockquote|h[1-6]|tr|title)>", re.I)
_TAG = re.compile(r"<[A-Za-z/!][^>]*>")
_TOKEN = _regex.compile(r"[\p{L}\p{N}_]+")


def html_to_text(s):
    if s is None:
        return None
    s = _TAG.sub("", _BREAK.sub("\n", _DROP.sub("", s)))
    return _html.unescape(s).strip("\n")


def tokens(s):
    return _TOKEN.findall(s.lower()) if s is not None else []


def corpus_text(title, qbody, rbody):
    return "\n".join(p for p in (html_to_text(title), html_to_text(qbody), html_to_text(rbody)) if p is not None)


def merged_corpus(doc_rows):
    """doc_rows: (tag, question_id, title, question_body, response_body) -> {doc_id: text}."""
    first = {}
    for tag, qid, title, qb, rb in doc_rows:
        if qid not in first or tag < first[qid][0]:
            first[qid] = (tag, title, qb, rb)
    return {qid: corpus_text(*v[1:]) for qid, v in first.items()}


def bm25_rank(corpus, query, k=5):
    toks = {d: tokens(t) for d, t in corpus.items()}
    toks = {d: t for d, t in toks.items() if t}
    n = len(toks)
    avg = sum(len(t) for t in toks.values()) / n
    df = {}
    for t in toks.values():
        for w in set(t):
            df[w] = df.get(w, 0) + 1
    q = set(tokens(query))
    scores = {}
    for d, t in toks.items():
        s, found = 0.0, False
        for w in q:
            tf = t.count(w)
            if tf:
                found = True
                idf = math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avg))
        if found:
            scores[d] = round(s, 6)
    ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, d, s) for i, (d, s) in enumerate(ranked)]
