"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpusmill.llm import manifest
from tests.llm.rows import DOCUMENTS, documents


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text))


def grow(leaves):
    """Root of a tree and, for each leaf, the runs on its way up with its place in each."""
    level, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % 8
            ways[i].append((level[start : start + 8], place % 8))
        level, at = [digest(level[i : i + 8]) for i in range(0, len(level), 8)], [p // 8 for p in at]
    return (level or [None])[0], ways


def expected(rows):
    trees = defaultdict(list)
    for r in rows:
        trees[r.lang].append(r)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = []
    for name in names:
        trees[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r, r.text)))
        grown.append(grow([leaf(r, r.text) for r in trees[name]]))
    root, tops = grow([subroot for subroot, _ in grown])
    for name, (subroot, ways), top in zip(names, grown, tops):
        for r, way in zip(trees[name], ways):
            folded = leaf(r, r.copy)
            for run, place in way + top:
                folded = digest([*run[:place], folded, *run[place + 1 :]])
            proof = digest(d for run, place in way + top for i, d in enumerate(run) if i != place)
            yield r.doc_id, leaf(r, r.text), subroot, root, proof, folded, folded == root


def with_copies(docs):
    """Documents beside copies of their texts, made up for the test: every third one has lost its capital letters."""
    return docs.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))


def same(spark, docs):
    got = sorted(map(tuple, manifest.check_copies(spark, docs).collect()), key=repr)
    assert got == sorted(expected(docs.collect()), key=repr)
    return got


@pytest.mark.parametrize("n", [0, 1, 2, 8, 9, 65])
def test_small_trees(spark, n):
    same(spark, with_copies(documents(spark, [f"Text {i}" for i in range(n)])))


def test_odd_rows(spark):
    rows = [(i, "Text", lang, "a", 4) for i, lang in enumerate([None, "", "z", "é", "\U0001f600", "￿", "z"])]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, None, None, None, None)] * 2, DOCUMENTS)
    same(spark, with_copies(docs).unionByName(with_copies(documents(spark))).withColumn("tree", F.lit(1)).withColumn("digest", F.lit("x")))


def test_tables(spark, sf):
    got = same(spark, with_copies(spark.read.parquet(f"{sf}/documents.parquet")))
    assert 0.6 < sum(r[-1] for r in got) / len(got) < 1


def test_trees_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    for n in (64, 65, 600):
        leaves = [digest([str(i)]) for i in range(n)]
        # What tasks do, in this process: whole blocks, whose roots are the next pass's leaves.
        passes = [leaves]
        while len(passes[-1]) > 1 or len(passes) == 1:
            passes.append([manifest.Block(passes[-1][i : i + 8], len(passes[-1])).climb()[-1] for i in range(0, len(passes[-1]), 8)])
        root, ways = grow(leaves)
        assert passes[-1] == [root]
        proofs = [[]]
        for level in reversed(passes[:-1]):
            proofs = [p for i, above in enumerate(proofs) for p in manifest.Block(level[8 * i : 8 * i + 8], len(level)).descend(above)]
        assert proofs == [[{"before": "".join(run[:p]), "after": "".join(run[p + 1 :])} for run, p in way] for way in ways]


def test_more_documents_than_a_block_holds(spark):
    docs = spark.range(manifest.BLOCK * 2 + 3).selectExpr("id doc_id", "cast(id as string) text", "if(id % 1000 = 7, 'b', 'a') lang", "'s' source", "1L n_chars")
    same(spark, with_copies(docs))
