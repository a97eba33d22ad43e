"""A Merkle tree over documents, with which any copy of a document can be checked.

Each source has a tree of its own, whose leaves are the digests of its documents;
the roots of the sources are the leaves of a last tree. Builders take aligned
blocks of leaves and append nodes to a log in the order in which they are
complete. In such a log the place of a node follows from the sizes of the
subtrees before it, so the siblings on the way to the root are read by position.
Roots of blocks are the leaves of the builders above.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stress_signals.llm.ranks import ranked
from stress_signals.session import materialize

FAN = 3
#: Levels that one builder adds, and so the number of its leaves.
LEVELS = 8
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A step towards the root: the digests beside a node, to its left and to its right.
PATH = "array<struct<left: string, right: string>>"


def document_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, or a dash for null.

    ``replaced`` gives other values for some fields, for instance those of a copy.
    """
    def part(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def node_digest(*below: str) -> str:
    return sha256("".join(below).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to ``levels`` above the leaves, each as soon as those below it are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        node = node_digest(*waiting[level])
        waiting[level].clear()
        append(level + 1, node)

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


@lru_cache(maxsize=64)
def log_positions(leaves: int, levels: int) -> list[np.ndarray]:
    """For each level, where its nodes stand in the log.

    Before a node come all nodes over the leaves up to its end, but of the levels
    above it only those that were complete before its first leaf.
    """
    found = []
    for level in range(levels + 1):
        start = np.arange(-(-leaves // FAN**level)) * FAN**level
        end = np.minimum(start + FAN**level, leaves)
        below = sum(-(-end // FAN**k) for k in range(level + 1))
        found.append(below + sum((start // FAN**k for k in range(level + 1, levels + 1)), np.zeros_like(start)) - 1)
    return found


def sibling_paths(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each level below the top, the digests left and right of every node in its run."""
    steps = []
    for where in log_positions(leaves, levels)[:levels]:
        nodes = [log[p] for p in where]
        steps.append([("".join(nodes[i - i % FAN : i]), "".join(nodes[i + 1 : i - i % FAN + FAN])) for i in range(len(nodes))])
    return steps


def _build(table: pa.Table) -> pa.Table:
    """The log of one builder, from the leaves of its block."""
    table = table.sort_by("rank")
    leaves, size = table["digest"].to_pylist(), table["size"][0].as_py()
    levels = height(size) if size <= BLOCK else LEVELS
    log = completion_log(leaves, levels)
    return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "size": table["size"][:1], "leaves": [len(leaves)], "levels": pa.array([levels], pa.int32()), "log": [log], "top": [log[-1]]})


BUILT = "tree string, block bigint, size bigint, leaves bigint, levels int, log array<string>, top string"


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Logs of all builders, lowest first, over nodes with tree, rank, size (of the tree) and digest."""
    tiers = []
    while True:
        blocks = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "rank", "size", "digest")
        tiers.append(materialize(blocks.groupBy("tree", "block").applyInArrow(_build, BUILT)))
        above = tiers[-1].where(F.col("size") > BLOCK)
        if above.isEmpty():
            return tiers
        nodes = above.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """Columns tree and root."""
    tops = [t.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("root")) for t in tiers]
    return tops[0] if len(tops) == 1 else tops[0].union(tree_roots(tiers[1:]))


def _descend(table: pa.Table) -> pa.Table:
    """Paths of a block's leaves, which are the blocks of the tier below."""
    rows = []
    for row in table.to_pylist():
        steps = sibling_paths(row["log"], row["leaves"], row["levels"])
        for leaf in range(row["leaves"]):
            path = [{"left": a, "right": b} for a, b in (steps[k][leaf // FAN**k] for k in range(row["levels"]))]
            rows.append((row["tree"], row["block"] * BLOCK + leaf, path + row["path"], row["subroot"], row["root"]))
    step = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    types = (pa.string(), pa.int64(), step, pa.string(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["tree", "block", "path", "subroot", "root"])


PATHS = f"tree string, block bigint, path {PATH}, subroot string, root string"


def with_paths(tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest builders with their ``path`` to the root of all trees.

    ``top`` has the path, subroot and root of every tree, which all its builders get.
    """
    known = ("path", "subroot", "root")
    path = None
    for tier in reversed(tiers):
        ends = top.select(F.col("tree").alias("_tree"), *known)
        found = tier.where(F.col("size") <= BLOCK).join(ends, F.col("tree").eqNullSafe(F.col("_tree"))).select(*tier.columns, *known)
        if path is not None:
            above = path.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), *known)
            same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
            found = found.union(tier.where(F.col("size") > BLOCK).join(above, same).select(*tier.columns, *known))
        if tier is not tiers[0]:
            path = found.groupBy("tree", "block").applyInArrow(_descend, PATHS)
    return found


def _prove(leaves: pa.Table, builder: pa.Table) -> pa.Table:
    """Fold every received digest of a block up to the root, by the siblings of the document that it claims to be."""
    block = builder.to_pylist()[0]
    steps = sibling_paths(block["log"], block["leaves"], block["levels"])
    above = [(step["left"], step["right"]) for step in block["path"]]
    rest = "".join(a + b for a, b in above)
    proofs, folded = [], []
    for rank, node in zip((leaves["rank"].to_numpy() % BLOCK).tolist(), leaves["received"].to_pylist(), strict=True):
        path = [steps[k][rank // FAN**k] for k in range(block["levels"])]
        proofs.append(node_digest(*(a + b for a, b in path), rest))
        for left, right in path + above:
            node = node_digest(left, node, right)
        folded.append(node)
    subroot, root = ([block[c]] * len(leaves) for c in ("subroot", "root"))
    verified = [node == block["root"] for node in folded]
    return pa.table([leaves["doc_id"], leaves["digest"], subroot, root, proofs, folded, verified], PROVEN_NAMES)


PROVEN = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
PROVEN_NAMES = [field.split()[0] for field in PROVEN.split(", ")]


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``received`` is the digest of the copy to be checked against each document,
    by default the document's own. Folding it with the siblings of the document
    gives the root only if both are equal. Leaves of a source stand by doc_id,
    those with the same doc_id by digest, null first; null is a source too. A
    repeated row has a leaf of its own. Without documents there is no root.
    """
    digests = docs.select("doc_id", F.col("source").alias("tree"), document_digest().alias("digest"), (document_digest() if received is None else received).alias("received"))
    leaves = ranked(digests, "tree", F.col("doc_id").asc_nulls_first(), F.col("digest"))
    tiers = grow(leaves)
    subroots = tree_roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = ranked(subroots, "tree", F.col("source").asc_nulls_first())
    crown = grow(sources)
    end = tree_roots(crown).select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), "root")
    paths = with_paths(crown, end).groupBy("tree", "block").applyInArrow(_descend, PATHS)
    tops = sources.join(paths.select("block", "path", "root"), F.col("rank") == F.col("block"))
    blocks = with_paths(tiers, tops.select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"), "root"))
    own = leaves.withColumn("block", F.floor(F.col("rank") / BLOCK))
    return own.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove, PROVEN)
