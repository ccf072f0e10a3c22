"""A Merkle manifest of a table: one digest for all rows, and for every row a proof that it is part of them.

Rows are leaves, grouped into trees (such as one tree for each source) and
ordered within them.  While several nodes remain, every three successive ones
become one: the digest of their digests.  The roots of all trees are the leaves
of one last tree, whose root stands for the whole table.

Trees are cut into blocks, aligned subtrees of up to ``3 ** BLOCK_HEIGHT`` leaves,
so that no task holds more than a block.  The roots of a level's blocks are the
leaves of the next level, until each tree has a single block.  A block stores its
nodes in van Emde Boas order: the tree is cut at half its height, the top part
comes first and then each bottom part, and every part is stored in the same way.
Nodes near each other in the tree then lie near each other in the array, whatever
the size of a cache line, and :func:`address` finds any node by arithmetic alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.operators.ranking import rank_rows
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize

ARITY = 3

#: Levels of a block above its leaves: 2,187 leaves at most.
BLOCK_HEIGHT = 7

PROOF_TYPE = "array<struct<before:string,after:string>>"


def subtree_size(levels: int) -> int:
    """Nodes of a complete tree with so many levels of nodes."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of the level ``depth`` (0: the root) lie in van Emde Boas order."""
    index, found = np.asarray(index, np.int64), 0
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        width = ARITY**depth
        found = found + subtree_size(top) + index // width * subtree_size(levels)
        index = index % width
    return found + np.zeros_like(index)


def block_height(leaves: int, whole: bool, height: int) -> int:
    """Levels above the leaves of a block; a tree's only block (``whole``) ends where one node is left."""
    if not whole:
        return height
    needed = 0
    while ARITY**needed < leaves:
        needed += 1
    return needed


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """All nodes of a block, in van Emde Boas order; places without a node are None."""
    stored = np.full(subtree_size(height + 1), None, object)
    level = leaves
    for depth in range(height, -1, -1):
        stored[address(height + 1, depth, np.arange(len(level)))] = level
        level = [_digest(level[i : i + ARITY]) for i in range(0, len(level), ARITY)]
    return stored


def block_proofs(stored: np.ndarray, height: int, leaves: int) -> list[list[tuple[str, str]]]:
    """For each leaf, level by level, the digests before and after its node among the nodes joined with it."""
    places, steps = np.arange(leaves), []
    count = leaves
    for depth in range(height, 0, -1):
        level = stored[address(height + 1, depth, np.arange(count))]
        around = []
        for i in range(count):
            run = i - i % ARITY
            around.append(("".join(level[run:i]), "".join(level[i + 1 : run + ARITY])))
        steps.append([around[i] for i in places])
        places, count = places // ARITY, -(-count // ARITY)
    return [list(path) for path in zip(*steps)] if steps else [[] for _ in range(leaves)]


def _build(height: int):
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size = int(rows["size"].iloc[0])
        tall = block_height(len(rows), size <= ARITY**height, height)
        nodes = build_block(rows["digest"].tolist(), tall)
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "size": [size], "height": [tall], "nodes": [nodes], "top": [nodes[0]]})

    return build


def _prove(key: tuple, rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    block = blocks.iloc[0]
    above = [(step["before"], step["after"]) for step in block["proof"]]
    proofs = block_proofs(np.asarray(block["nodes"], object), int(block["height"]), len(rows))
    rows = rows.sort_values("position")
    return pd.DataFrame({
        "tree": key[0], "position": rows["position"].to_numpy(),
        "proof": [[{"before": b, "after": a} for b, a in path + above] for path in proofs],
    })


def _proofs(nodes: DataFrame, largest: int, height: int) -> tuple[DataFrame, DataFrame]:
    """The proofs of all nodes (``tree``, ``position``, ``digest``, ``size``) and the root of each tree."""
    width = ARITY**height
    placed = nodes.withColumn("block", F.expr(f"position div {width}"))
    blocks = materialize(
        placed.groupBy("tree", "block").applyInPandas(
            _build(height), "tree string, block long, size long, height int, nodes array<string>, top string"
        ),
        "manifest-blocks",
    )
    if largest <= width:
        roots = blocks.select("tree", F.col("top").alias("root"))
        blocks = blocks.withColumn("proof", F.array().cast(PROOF_TYPE))
    else:
        upper = blocks.select(
            "tree", F.col("block").alias("position"), F.col("top").alias("digest"), F.ceil(F.col("size") / width).alias("size")
        )
        above, roots = _proofs(upper, -(-largest // width), height)
        blocks = blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    proofs = placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        _prove, f"tree string, position long, proof {PROOF_TYPE}"
    )
    return proofs, roots


def field_text(value: Column) -> Column:
    """A value as it enters a leaf: its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values; different values never give the same input."""
    return F.sha2(F.concat(*[field_text(v) for v in values]).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    steps = F.transform(proof, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def merkle_manifest(leaves: DataFrame, tree: str, order: str, digest: str, height: int = BLOCK_HEIGHT) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's tree), ``root`` (of the table) and ``proof`` (an array of steps).

    Column ``tree`` names the tree of a row, ``order`` its place there and ``digest``
    its leaf.  A null tree is a tree of its own, before the others, which follow
    by the bytes of their names.  Nulls in ``order`` come first; rows that tie are
    ordered by ``digest``.  Equal rows each are a leaf.  No rows give no rows.  Columns of the
    same names as the three new ones are replaced; all others are kept.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # the null tree is ""
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        name.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")
    )
    ranked = rank_rows(rows, [F.col("order").asc_nulls_first(), "digest"], ["tree"], "position")
    ranked = materialize(ranked.select("tree", (F.col("position") - 1).alias("position"), "digest", "row"), "manifest-leaves")
    sizes = materialize(ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "manifest-sizes")
    largest, trees = sizes.agg(F.max("size"), F.count(F.lit(1))).first()
    nodes = ranked.select("tree", "position", "digest").join(broadcast_if_small(sizes), "tree")
    proofs, roots = _proofs(nodes, largest or 0, height)

    subroots = materialize(roots.withColumnRenamed("root", "subroot"), "manifest-roots")
    tops = rank_rows(subroots.select(F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"], (), "position")
    tops = materialize(tops.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), "digest", "name"), "manifest-tops")
    above, root = _proofs(tops.select("tree", "position", "digest", F.lit(trees).cast("long").alias("size")), trees, height)
    ends = (
        tops.join(above.select("position", F.col("proof").alias("above")), "position")
        .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "above")
    )
    ends = materialize(ends, "manifest-ends")
    top = root.first()
    return (
        ranked.join(proofs, ["tree", "position"]).join(broadcast_if_small(ends), "tree")
        .select("row.*", "subroot", F.lit(top and top["root"]).alias("root"), F.concat("proof", "above").alias("proof"))
    )
