"""A dataset manifest: one digest for the whole dataset, and a proof for every document.

Documents are the leaves of one hash tree per language, whose roots are the
leaves of a last tree. The digest of that tree's root stands for the dataset. A
document and its proof, the digests beside its way up, are enough to compute
that root again, so a single changed document shows without the others.

The trees are processed forward in time: nodes are labelled so that parents come
after their children, and a priority queue ordered by label carries each digest to
the parent that will need it. A second sweep in reverse order carries the proof of
each parent to its children. Only one block of leaves is in memory at a time.
Messages that leave a block wait in a table and become the leaves of the next
pass, so any number of documents takes a few passes.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.sources.tables import cut_lineage

#: Children of a node.
FAN = 8
#: Levels of a block, which so has up to ``FAN ** LEVELS`` leaves.
LEVELS = 4
BLOCK = FAN**LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before: string, after: string>>"
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf(*values: Column) -> Column:
    """Digest of a document: each value with its length in bytes, ``-`` if null, so no two documents are spelled alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def number(spark: SparkSession, nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes(tree, ...)`` with ``place``, the position in its tree by ``order``, and ``n``, the size of the tree.

    Ranges of the order are sorted by one task each; their sizes give the
    positions, so a tree may hold any share of the rows.
    """
    nodes = nodes.withColumn("tie", F.monotonically_increasing_id())
    ranges = nodes.repartitionByRange("tree", *order, "tie").sortWithinPartitions("tree", *order, "tie").drop("tie")
    ranges = cut_lineage(spark, ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    runs = ranges.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("at").alias("first")).select(
        "tree", "part", "first",
        F.expr("sum(size) over (partition by tree order by part) - size").alias("earlier"),
        F.expr("sum(size) over (partition by tree)").alias("n"),
    )
    return ranges.join(runs, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("earlier")).drop("part", "at", "first", "earlier")


class Block:
    """The nodes above some neighbouring leaves of a tree, labelled level by level from the leaves up."""

    def __init__(self, leaves: list[str], n: int):
        # A tree of one block ends at its root. In a larger tree every block has all its levels, even above a single leaf.
        self.first, size, levels = [0], len(leaves), 0
        while size > 1 if n <= BLOCK else levels < LEVELS:
            self.first.append(self.first[-1] + size)
            size, levels = -(-size // FAN), levels + 1
        self.root = self.first[-1] + size - 1
        self.leaves = leaves

    def parents(self):
        """Each label's parent, in order; the root has none."""
        for here, above in zip(self.first, self.first[1:]):
            yield from (above + (label - here) // FAN for label in range(here, above))

    def climb(self) -> list[str]:
        """Digest of every node by label. The queue delivers the children's digests to each parent."""
        digests, queue = list(self.leaves), []
        for label, parent in enumerate(self.parents()):
            if label == len(digests):
                digests.append(self._receive(queue, label))
            heappush(queue, (parent, label, digests[label]))
        if queue:
            digests.append(self._receive(queue, self.root))
        return digests

    @staticmethod
    def _receive(queue: list, label: int) -> str:
        run = []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        return hashlib.sha256("".join(run).encode()).hexdigest()

    def descend(self, above: list[dict]) -> list[list[dict]]:
        """Proof of every leaf, given the root's. The queue, in reverse order, delivers each parent's proof to its children."""
        digests, children = self.climb(), {}
        for label, parent in enumerate(self.parents()):
            children.setdefault(parent, []).append(label)
        proofs, queue = [above] * len(self.leaves), [(-self.root, above)]
        while queue:
            label, proof = heappop(queue)
            run = children.get(-label)
            if run is None:
                proofs[-label] = proof
                continue
            for i, child in enumerate(run):
                step = {"before": "".join(digests[c] for c in run[:i]), "after": "".join(digests[c] for c in run[i + 1 :])}
                heappush(queue, (-child, [step, *proof]))
        return proofs


def _ordered(table: pa.Table) -> tuple[pa.Table, Block]:
    table = table.sort_by("place")
    return table, Block(table.column("digest").to_pylist(), table.column("n")[0].as_py())


def hash_blocks(nodes: DataFrame) -> DataFrame:
    """The next pass's nodes: the root of each block of ``nodes(tree, place, n, digest)``."""

    def climb(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, block = _ordered(table)
        n = -(-table.column("n")[0].as_py() // BLOCK)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "n": [n], "digest": [block.climb()[-1]]})

    blocks = nodes.select("tree", "place", "n", "digest").groupBy("tree", (F.floor(F.col("place") / BLOCK)).alias("block"))
    return blocks.applyInArrow(climb, "tree string, place long, n long, digest string")


def prove_blocks(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``nodes`` with their proof and the ``subroot`` and ``root`` of their tree, from ``roots``, which has them for each block."""

    def descend(table: pa.Table, root: pa.Table) -> pa.Table:
        table, block = _ordered(table)
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([root.column(name)[0].as_py()] * table.num_rows, pa.string()))
        return table.append_column("proof", pa.array(block.descend(root.column("proof")[0].as_py()), STEPS))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    blocks = nodes.groupBy("tree", (F.floor(F.col("place") / BLOCK)).alias("block"))
    above = roots.select("tree", F.col("place").alias("block"), "subroot", "root", "proof").groupBy("tree", "block")
    return blocks.cogroup(above).applyInArrow(descend, f"{schema}, subroot string, root string, proof {PROOF}")


def _passes(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """The nodes of each pass. The last one has a single node for each tree."""
    passes, most = [nodes], nodes.agg(F.max("n")).first()[0] or 1
    while len(passes) == 1 or most > 1:
        passes.append(cut_lineage(spark, hash_blocks(passes[-1])))
        most = -(-most // BLOCK)
    return passes


def _prove(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first pass's nodes with their proofs, from ``roots``, which has those of the last pass."""
    for nodes in reversed(passes[:-1]):
        roots = prove_blocks(nodes, roots)
    return roots


def build_manifest(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """``leaves(tree, doc_id, digest, ...)`` with the ``subroot`` of their tree, the ``root`` of all and their ``proof``.

    A tree has its leaves in the order of ``doc_id`` and ``digest``, nulls first; the trees
    follow one another by name in UTF-8 order. Every 8 consecutive nodes of a level
    (fewer at its end) are hashed into one, until one is left. ``proof`` has a step
    for each level: the digests before and after the own one. Repeated rows are
    leaves each. Without leaves the result is empty.
    """
    trees = _passes(spark, number(spark, leaves, ["doc_id", "digest"]))
    top = _passes(spark, number(spark, trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]))
    root = top[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = _prove(top, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    return _prove(trees, subroots).drop("place", "n")


def check_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The manifest of ``docs`` and what it says about a copy of each text, in the column ``copy``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``proof_sha256`` is the digest of all digests of the proof. ``folded_root`` is
    the root that the copy leads to; the copy is verified if that is the
    manifest's. A null text is told from an empty one. Further columns are ignored.
    """
    others = [F.col(name) for name in FIELDS if name != "text"]
    # A null language comes first, whatever the others are called.
    tree = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf(*others, F.col("text")).alias("digest"), leaf(*others, F.col("copy")).alias("received"))
    proved = build_manifest(spark, leaves)
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), fold(F.col("received"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
