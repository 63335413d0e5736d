import random
from hashlib import sha256

import pytest

from cartlens.llm.prefix_trie import prefix_trie, turn_sequences


def plain_trie(conversations):
    """Every node by looking each beginning up in a dictionary."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    rows = []
    for start, own in members.items():
        below = [p for p in members if p[:len(start)] == start]
        children = lambda p: sum(len(q) == len(p) + 1 and q[:-1] == p for q in members)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        rows.append((min(own), len(start), min(members[start[:-1]]) if start else None, len(own), children(start), sum(not children(p) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_chats(seed, n):
    """Made-up turns; many conversations share their beginnings."""
    draw = random.Random(seed)
    chats = {c: () for c in draw.sample(range(10 * n), n)}
    for c in chats:
        chats[c] = tuple((draw.choice(["user", "assistant"]), draw.choice(["yes", "no no", ""])) for _ in range(draw.choice([1, 2, 3, 5, 9])))
        if draw.random() < 0.3:
            chats[c] = draw.choice(list(chats.values())) or chats[c]
    return chats


@pytest.mark.parametrize("partitions", [1, 5, 14])
def test_same_as_looking_up_every_beginning(spark, partitions):
    chats = made_up_chats(partitions, 60)
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
        got = sorted((tuple(r) for r in prefix_trie(turn_sequences(turns)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert got == plain_trie(chats)


def test_odd_rows(spark):
    # Made-up turns with nulls, repeated rows, an empty conversation and an extra column.
    rows = [(1, None, None, None, 0), (1, 0, "user", "a  b", 0), (2, 0, "user", "a  b", 0), (2, 0, "user", "a  b", 0), (3, 5, "", "", 0), (None, 1, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, words int")
    sequences = turn_sequences(turns)
    empty = sequences.where("conv_id = 1").selectExpr("9L as conv_id", "slice(turns, 1, 0) as turns")
    got = sorted((tuple(r) for r in prefix_trie(sequences.unionByName(empty)).collect()), key=repr)
    a, blank = ("user", "a  b"), ("", "")
    assert got == plain_trie({1: (blank, a), 2: (a, a), 3: (blank,), 9: ()})
    assert prefix_trie(sequences.limit(0)).count() == 0
