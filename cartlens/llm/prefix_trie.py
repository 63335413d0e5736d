"""The trie of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns, so those that begin alike are neighbours.  The
number of turns that neighbours share is an edge between them.  Taken from the longest
to the shortest, the edges join ever larger groups (union-find), and each join is a
branching node of the trie; the nodes between two joins lie on one branch.

The sorted conversations are split into ranges, each a task of its own.  A node whose
conversations all lie in one range is finished there.  Of the others, which neighbouring
ranges share, each range hands on what it knows.  These few rows are merged by node, and
summed up from the leaves to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_TURNS = "array<struct<digest:binary,words:int>>"
_NOTHING = sha256(b"").hexdigest()

_FOUND = pa.schema([("part", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("branch", pa.binary()),
                    *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")),
                    ("ends", pa.binary()), ("ends_sha256", pa.string())])
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as digests of role and text
    with the number of words.  A null turn number comes first; equal ones are ordered by
    digest; a null role or text is empty.  A conversation is one row of 16 bytes a turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    words = F.regexp_count(text, F.lit(_WORD))
    return (turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns")))


@dataclass
class Group:
    """Conversations ``first`` to ``last`` of a range, and their node at ``depth``."""
    first: int
    last: int
    depth: int
    conv_id: int
    ends: list[int]  # conversations that end at the node
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    children: list[dict] = field(default_factory=list)  # finished ones, which don't know this node's conv_id yet


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two conversations share from the first on."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _keys(turns: list[bytes], depth: int) -> list[bytes]:
    """A name for each beginning of up to ``depth`` turns."""
    state, keys = sha256(), [b""]
    for turn in turns[:depth]:
        state.update(turn)
        keys.append(state.digest()[:16])
    return keys


def range_nodes(conversations: list[tuple[int, list[bytes], list[int]]], before: list[bytes] | None, after: list[bytes] | None) -> list[dict]:
    """The trie of sorted conversations ``(conv_id, turns, words)``.

    ``before`` and ``after`` are the turns of the neighbours outside of the range.  Nodes that
    these may share have a ``key``, and hold only what comes from finished nodes right below.
    """
    turns = [t for _, t, _ in conversations]
    first_keys = _keys(turns[0], _shared(before, turns[0]) if before is not None else 0)
    last_keys = _keys(turns[-1], _shared(turns[-1], after) if after is not None else 0)
    groups = [Group(i, i, len(t), c, [c]) for i, (c, t, _) in enumerate(conversations)]
    parent = list(range(len(groups)))
    found: list[dict] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def key(group: Group, depth: int) -> bytes | None:
        if group.first == 0 and depth < len(first_keys):
            return first_keys[depth]
        return last_keys[depth] if group.last == len(groups) - 1 and depth < len(last_keys) else None

    def lift(group: Group, depth: int) -> Group:
        """Write the nodes above the group's own up to, but not including, ``depth``."""
        while group.depth > depth:
            own = key(group, group.depth)
            n = group.last - group.first + 1
            words = conversations[group.first][2][group.depth - 1] if group.depth else 0
            node = {"key": own, "conv_id": group.conv_id, "depth": group.depth, "n_convs": n, "n_children": group.n_children, "words": words}
            for child in group.children:
                child |= {"parent_conv_id": None, "parent_key": own} if own is not None else {"parent_conv_id": group.conv_id}
            ends = ",".join(map(str, group.ends)).encode()
            if own is not None:
                node |= {"n_leaves": group.n_leaves, "saved_tokens": group.saved, "ends": ends,
                         "parent_key": key(group, group.depth - 1) if group.depth else None}
                if group.depth:
                    node["branch"] = key(group, 1)
                children, leaves, saved, open_children = [], 0, 0, 0
            else:
                saved = group.saved + (n - 1) * words
                leaves = group.n_leaves or 1
                node |= {"n_leaves": leaves, "saved_tokens": saved, "ends_sha256": sha256(ends).hexdigest()}
                children, open_children = [node], 1
            found.append(node)
            group = Group(group.first, group.last, group.depth - 1, group.conv_id, [], open_children, leaves, saved, children)
        return group

    edges = [_shared(a, b) for a, b in zip(turns, turns[1:])]
    for i in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
        a, b = root(i), root(i + 1)
        left, right = lift(groups[a], edges[i]), lift(groups[b], edges[i])
        # Equal edges come from left to right, so the left lists are those that grow.
        left.ends.extend(right.ends)
        left.children.extend(right.children)
        parent[b] = a
        groups[a] = Group(left.first, right.last, edges[i], min(left.conv_id, right.conv_id), left.ends, left.n_children + right.n_children,
                          left.n_leaves + right.n_leaves, left.saved + right.saved, left.children)
    lift(groups[root(0)], -1)
    return found


def _summed(branch: pa.Table) -> pa.Table:
    """Shared nodes of one branch with leaves, children and savings summed from the leaves up."""
    nodes = {n["key"]: n for n in branch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if above := nodes.get(node["parent_key"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    return pa.Table.from_pylist(list(nodes.values()), schema=branch.schema)


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, whose parts come in order."""
    key, state = None, None
    for batch in batches:
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                state.update(b"," + ends)
                continue
            if state:
                yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
            key, state = own, sha256(ends)
    if state:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations ``(conv_id, turns)``.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    beginning one turn shorter.  ``n_leaves`` and ``saved_tokens`` cover everything below as
    well: a turn is saved once for each further conversation that shares it, and counts its
    words.  ``ends_sha256`` is the hash of the conversations that end there, by id.  Empty
    conversations end at the root, and an empty table has no nodes.  ``conv_id`` is a
    unique whole number; one that is null is left out.
    """
    ranged = materialize(sequences.where("conv_id is not null").select("conv_id", "turns").repartitionByRange("turns", "conv_id")
                         .withColumn("part", F.spark_partition_id()), "trie-ranges")
    by_part = Window.orderBy("part")
    ends = ranged.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    neighbours = ends.select("part", F.lag("high").over(by_part)["digest"].alias("before"), F.lead("low").over(by_part)["digest"].alias("after"))

    def build(part: pa.Table, outside: pa.Table) -> pa.Table:
        number = part.column("part")[0].as_py()
        rows = [(c, [t["digest"] for t in turns], [t["words"] for t in turns]) for c, turns in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist())]
        rows.sort(key=lambda row: (row[1], row[0]))
        nodes = range_nodes(rows, outside.column("before")[0].as_py(), outside.column("after")[0].as_py())
        return pa.Table.from_pylist([{"part": number} | node for node in nodes], schema=_FOUND)

    schema = ", ".join(f"{f.name} {({pa.int32(): 'int', pa.int64(): 'long', pa.binary(): 'binary'}).get(f.type, 'string')}" for f in _FOUND)
    found = materialize(ranged.groupBy("part").cogroup(neighbours.groupBy("part")).applyInArrow(build, schema), "trie-nodes")
    open_nodes = found.where("key is not null")
    merged = open_nodes.groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("parent_key", "branch", "conv_id", "depth", "parent_conv_id", "words")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in merged.schema)
    below = materialize(merged.where("depth > 0").groupBy("branch").applyInArrow(_summed, schema), "trie-shared")
    beneath = below.where("depth = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(f"_{c}") for c in ("n_leaves", "saved_tokens")), F.count(F.lit(1)).alias("_n_children"))
    top = merged.where("depth = 0").crossJoin(beneath)  # one row each
    top = top.withColumns({c: F.col(c) + F.col(f"_{c}") for c in ("n_children", "saved_tokens")})
    top = top.withColumn("n_leaves", F.greatest(F.col("n_leaves") + F.col("_n_leaves"), F.lit(1))).select(merged.columns)
    shared = materialize(top.unionByName(below), "trie-merged")
    hashes = (open_nodes.where(F.length("ends") > 0).select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
              .mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    shared = shared.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))
    nodes = found.where("key is null").select("parent_key", *_NODE).unionByName(shared.select("parent_key", *_NODE))
    return nodes.join(names, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(_NODE)
