"""Spelling variants against all pairs of words. The misspelled words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpusmill.llm.spelling import group_variants, words
from tests.llm.rows import TEXTS, documents


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences, min_length=6, min_count=5, ratio=5):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts.get(form[w])


def variants(rng, word):
    """Words one letter apart, with letters that repeat and accents."""
    alphabet = "aeinstéÿ"
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(alphabet) + word[i:], word[:i] + rng.choice(alphabet) + word[i + 1 :]])


def test_every_near_pair_is_found(spark):
    rng = random.Random(5)
    seen = ["aaaaaa", "aaaaaaa", "banana", "bananas", "étéété", "short", None, ""]
    for _ in range(400):
        seen.append(variants(rng, rng.choice([w for w in seen if w and len(w) > 4])))
    occurrences = [w for w in seen for _ in range(rng.choice([1, 5, 5, 6, 25, 30, 150, 700]))]
    got = group_variants(spark, spark.createDataFrame([(w,) for w in occurrences], "word string"))
    want = sorted(expected(occurrences), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert any(r[1] and r[2] != r[1] for r in want), "no chain of forms among the rows"


def test_words_of_texts(spark):
    got = words(documents(spark, ["It's ÉTÉ, naïve_2x", None, "", "日本"])).collect()
    assert sorted(r.word for r in got) == sorted(["it", "s", "ÉtÉ", "naïve", "x"])


@pytest.mark.parametrize("texts", [TEXTS * 5, [], [None, ""]])
def test_odd_texts(spark, texts):
    occurrences = words(documents(spark, texts))
    got = group_variants(spark, occurrences)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected([r.word for r in occurrences.collect()]), key=repr)
