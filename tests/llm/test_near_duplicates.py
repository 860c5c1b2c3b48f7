"""Near-duplicate classes against all pairs of n-gram sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpusmill.llm import near_duplicates
from corpusmill.llm.near_duplicates import choose_bands, find_near_duplicates
from tests.llm.rows import documents


def expected(texts, threshold=0.8):
    sets = {}
    for d, t in texts.items():
        w = re.findall(r"\w+", (t or "").lower())
        sets[d] = frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    by_set = {}
    for d, s in sets.items():
        by_set.setdefault(s, []).append(d)
    different = {s: len({texts[d] or "" for d in own}) for s, own in by_set.items()}
    sizes, links = sorted(by_set, key=len), {s: n - 1 for s, n in different.items()}
    for i, a in enumerate(sizes):
        for b in sizes[i + 1 :]:
            if a and len(a) < threshold * len(b):
                break
            if a and len(a & b) >= threshold * len(a | b):
                links[a] += different[b]
                links[b] += different[a]
                x, y = find(by_set[a][0]), find(by_set[b][0])
                root[max(x, y)] = min(x, y)
    for own in by_set.values():
        for d in own[1:]:
            x, y = find(own[0]), find(d)
            root[max(x, y)] = min(x, y)
    return {d: (find(d), links[s]) for d, s in sets.items()}


def run(spark, docs):
    rows = find_near_duplicates(spark, docs).collect()
    got = {r.doc_id: (r.class_id, r.n_links) for r in rows}
    assert len(rows) == docs.count()
    return got


def test_given_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    want = expected({r.doc_id: r.text for r in docs.collect()})
    got = run(spark, docs)
    assert len({c for c, _ in want.values()}) < 950  # there are copies to find
    assert np.mean([got[d] == w for d, w in want.items()]) > 0.995


@pytest.mark.parametrize("block", [1024, 16])
def test_a_chain_of_copies_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "!?", "one two", "One, two!", "one two three four five"]
    for _ in range(80):  # each copy changes a word of the one before
        words[rng.randrange(300)] = f"n{rng.random()}"
        texts.append(" ".join(words))
    texts += [texts[-1].upper(), "x " * 30_000]
    got, want = run(spark, documents(spark, texts)), expected(dict(enumerate(texts)))
    assert {d: c for d, (c, _) in got.items()} == {d: c for d, (c, _) in want.items()}
    assert np.mean([got[d] == w for d, w in want.items()]) > 0.95


def template_pages(pages, copies):
    """Made-up pages of which two thirds are one template; the last ``copies`` repeat another page but for a word."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(200)]
    texts = [" ".join([*template, *(f"n{rng.random()}" for _ in range(85))]) for _ in range(pages)]
    return texts + [t + " more" for t in texts[:copies]]


def test_pages_of_one_template_are_not_compared_with_each_other(spark):
    texts = template_pages(400, 30)
    group = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "node long, component long, text string")
    split = near_duplicates.split_by_rare_grams(spark, group, 0.8, 5).collect()
    assert {(r.node, r.component) for r in split} == {(i + k, i) for i in range(30) for k in (0, 400)}


def test_copies_among_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    texts = template_pages(150, 40)
    assert run(spark, documents(spark, texts)) == expected(dict(enumerate(texts)))


def test_long_texts_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 300)
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (200, 201, 220, 240, 900)]
    assert run(spark, documents(spark, texts)) == expected(dict(enumerate(texts)))


def test_links_between_texts_of_equal_words(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    docs = documents(spark, [text, text, text.upper(), text + "!", near, near + "?", "Ourere ertible.", "Ourere | ertible |", "alone"])
    assert run(spark, docs) == {0: (0, 4), 1: (0, 4), 2: (0, 4), 3: (0, 4), 4: (0, 4), 5: (0, 4), 6: (6, 1), 7: (6, 1), 8: (8, 0)}


def test_bands_and_no_documents(spark):
    bands, rows = choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 128
    assert find_near_duplicates(spark, documents(spark, [])).count() == 0
    assert find_near_duplicates(spark, documents(spark, ["alone in here"])).first().class_id == 0
