"""A hash tree over the rows of a dataset, to prove that a row belongs to it.

Every row is a leaf, its SHA-256 digest.  The leaves of a group (a language, say) are
folded eight at a time into their parents' digests until one node remains, and the
groups' roots are folded alike into one root.  A parent keeps copies of its hash state
as it was before each of its children.  To see what a changed row does to the root,
the state before that child is taken up again, with the new digest and the children to
its right only.

A task holds a block of 512 neighbouring leaves, or of 512 nodes further up.  What
stands above a block joins it as a short list of siblings, so a group of any size is
spread over its blocks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

FAN_OUT = 8
_LEVELS = 3  # of a block
BLOCK = FAN_OUT ** _LEVELS

_NODES = "tree string, place long, n long, digest string"
_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and the value, or as
    a dash if it is null, so that different rows never read alike."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


class HashTree:
    """The tree over ``digests`` (hex), up to ``levels`` high; else until one node remains."""

    def __init__(self, digests: list[str], levels: int | None = None):
        self.levels: list[list[str]] = []
        self.states: list[list] = []
        while len(self.levels) < levels if levels is not None else len(digests) > 1:
            states, parents = [], []
            for start in range(0, len(digests), FAN_OUT):
                state = sha256()
                for child in digests[start:start + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(digests)
            self.states.append(states)
            digests = parents
        self.root = digests[0]

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """What stands before and after the node, level by level."""
        steps = []
        for level in self.levels:
            start = place - place % FAN_OUT
            steps.append(("".join(level[start:place]), "".join(level[place + 1:start + FAN_OUT])))
            place //= FAN_OUT
        return steps

    def fold(self, place: int, digest: str) -> str:
        """The root if the leaf at ``place`` had this digest."""
        for level, states in zip(self.levels, self.states):
            state = states[place].copy()
            state.update("".join([digest, *level[place + 1:place - place % FAN_OUT + FAN_OUT]]).encode())
            digest, place = state.hexdigest(), place // FAN_OUT
        return digest


def _block_tree(block: pa.Table) -> tuple[pa.Table, HashTree]:
    block = block.sort_by("place")
    several = block.column("n")[0].as_py() > BLOCK
    return block, HashTree(block.column("digest").to_pylist(), _LEVELS if several else None)


def _block_root(block: pa.Table) -> pa.Table:
    block, tree = _block_tree(block)
    n = -(-block.column("n")[0].as_py() // BLOCK)
    return pa.table({"tree": block.column("tree")[:1], "place": [block.column("place")[0].as_py() // BLOCK], "n": [n], "digest": [tree.root]})


def _in_blocks(nodes: DataFrame, key: str = "place"):
    return nodes.groupBy("tree", F.floor(F.col(key) / BLOCK).alias("block"))


def node_paths(nodes: DataFrame, most: int) -> DataFrame:
    """``(tree, place, steps, top)``: the siblings on every node's way up, and the root of
    its tree.  ``nodes`` is ``(tree, place, n, digest)`` with places from 0 to n - 1, and
    ``most`` the greatest n."""
    if most <= 1:
        return nodes.select("tree", "place", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("top"))
    roots = materialize(_in_blocks(nodes).applyInArrow(_block_root, _NODES), "hash-tree-level")
    above = node_paths(roots, -(-most // BLOCK)).withColumn("place", F.col("place") * BLOCK)

    def extend(block: pa.Table, path: pa.Table) -> pa.Table:
        block, tree = _block_tree(block)
        upper, top = path.column("steps")[0].as_py(), path.column("top")[0].as_py()
        steps = [[{"before": a, "after": b} for a, b in tree.siblings(i)] + upper for i in range(block.num_rows)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": block.column("tree"), "place": block.column("place"), "steps": pa.array(steps, kind), "top": [top] * len(steps)})

    return _in_blocks(nodes).cogroup(_in_blocks(above)).applyInArrow(extend, f"tree string, place long, steps {_STEPS}, top string")


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` by ``order``, and ``n``, the
    number of rows of the tree.  A large tree is sorted in many ranges."""
    keys = ["tree", *order]
    ranged = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "hash-tree-order")
    part = F.shiftright("_at", 33)
    by_part = Window.partitionBy("tree")
    runs = (ranged.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .withColumns({"n": F.sum("_rows").over(by_part),
                          "_before": F.sum("_rows").over(by_part.orderBy("_part")) - F.col("_rows")}))
    return (ranged.withColumn("_part", part).join(runs, ["tree", "_part"])
            .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_part", "_first", "_rows", "_before"))


def prove_rows(rows: DataFrame, group: str = "lang", order: str = "doc_id", digest: str = "leaf", current: str = "current") -> DataFrame:
    """``(order, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row.

    ``digest`` is what the tree is built from.  ``current`` is the row's digest as it is now;
    ``folded_root`` is the root that follows from it, and ``verified`` says whether that
    is still the root.  ``proof_sha256`` is the hash of all siblings on the way up.  Groups
    are ordered by name, the null one first, and rows by ``order``, nulls first, then by
    digest.  An empty table has no rows and no root.
    """
    leaves = materialize(numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(order).alias("id"),
        F.col(digest).alias("digest"), F.col(current).alias("current")), "id", "digest", "current"), "hash-tree-leaves")
    largest = leaves.agg(F.max("n")).first()[0] or 0
    blocks = materialize(_in_blocks(leaves.select("tree", "place", "n", "digest")).applyInArrow(_block_root, _NODES), "hash-tree-blocks")
    paths = node_paths(blocks, -(-largest // BLOCK))
    subroots = paths.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest"))
    tops = materialize(numbered(subroots, "id"), "hash-tree-tops")
    upper = node_paths(tops.select("tree", "place", "n", "digest"), tops.count()).withColumnsRenamed({"steps": "upper", "top": "root"})
    above = (paths.join(tops.select(F.col("id").alias("tree"), F.col("place").alias("top_place")), "tree")
             .join(upper.drop("tree").withColumnRenamed("place", "top_place"), "top_place")
             .select("tree", (F.col("place") * BLOCK).alias("place"), F.concat("steps", "upper").alias("steps"), F.col("top").alias("subroot"), "root"))

    def prove(block: pa.Table, path: pa.Table) -> pa.Table:
        block, tree = _block_tree(block)
        subroot, root = path.column("subroot")[0].as_py(), path.column("root")[0].as_py()
        steps = [(s["before"], s["after"]) for s in path.column("steps")[0].as_py()]
        resumed = [(sha256(before.encode()), after.encode()) for before, after in steps]
        rest = "".join(before + after for before, after in steps).encode()
        proofs, folded = [], []
        for i, now in enumerate(block.column("current").to_pylist()):
            proofs.append(sha256("".join(a + b for a, b in tree.siblings(i)).encode() + rest).hexdigest())
            found = tree.fold(i, now)
            for before, after in resumed:
                state = before.copy()
                state.update(found.encode() + after)
                found = state.hexdigest()
            folded.append(found)
        n = block.num_rows
        return pa.table({"id": block.column("id"), "leaf": block.column("digest"), "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    schema = (f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    return _in_blocks(leaves).cogroup(_in_blocks(above)).applyInArrow(prove, schema).withColumnRenamed("id", order)
