import random
from hashlib import sha256

import pytest

from cartlens.llm import manifest
from cartlens.llm.manifest import HashTree, prove_rows, row_digest


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([sha256("".join(level[i:i + 8]).encode()).hexdigest() for i in range(0, len(level), 8)])
    return levels


def plain_siblings(levels, place):
    text = ""
    for level in levels[:-1]:
        start = place // 8 * 8
        text += "".join(level[start:place] + level[place + 1:start + 8])
        place //= 8
    return text


def digests(n, seed=0):
    return [sha256(f"{seed} {i}".encode()).hexdigest() for i in range(n)]


@pytest.mark.parametrize("n", [1, 2, 8, 9, 65, 700])
def test_folding_resumes_each_state(n):
    leaves = digests(n)
    tree = HashTree(leaves)
    assert tree.root == plain_levels(leaves)[-1][0]
    for place in {0, n // 2, n - 1}:
        changed = [*leaves[:place], "00" * 32, *leaves[place + 1:]]
        assert tree.fold(place, leaves[place]) == tree.root
        assert tree.fold(place, "00" * 32) == plain_levels(changed)[-1][0]


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** block_levels)
    draw = random.Random(3)
    sizes = {None: 3, "a": 1, "b": 600, "c": 65, "Z": 9, "é": 8, **{f"g{i}": 2 for i in range(12)}}
    groups = {lang: digests(n, lang) for lang, n in sizes.items()}
    rows, changed = [], {}
    for k, (lang, leaves) in enumerate(groups.items()):
        for i, leaf in enumerate(leaves):
            doc_id = i * 40 + k
            changed[doc_id] = draw.random() < 0.3
            rows.append((doc_id, lang, leaf, "ab" * 32 if changed[doc_id] else leaf))
    draw.shuffle(rows)
    got = {r.doc_id: r for r in prove_rows(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, current string")).collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_levels(leaves) for g, leaves in groups.items()}
    top = plain_levels([trees[g][-1][0] for g in order])
    assert len(got) == len(rows)
    for k, (lang, leaves) in enumerate(groups.items()):
        for i, leaf in enumerate(leaves):
            r = got[i * 40 + k]
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[lang][-1][0], top[-1][0])
            proof = plain_siblings(trees[lang], i) + plain_siblings(top, order.index(lang))
            assert r.proof_sha256 == sha256(proof.encode()).hexdigest()
            assert r.verified is (not changed[r.doc_id]) and (r.folded_root == r.root) is r.verified
    one = next(i for i, c in changed.items() if c and got[i].leaf in groups["b"])
    leaves = [("ab" * 32 if leaf == got[one].leaf else leaf) for leaf in groups["b"]]
    roots = [plain_levels(leaves)[-1][0] if g == "b" else trees[g][-1][0] for g in order]
    assert got[one].folded_root == plain_levels(roots)[-1][0]


def test_odd_rows(spark, odd_docs):
    rows = odd_docs.withColumn("leaf", row_digest("doc_id", "source", "lang", "text")).withColumn("current", row_digest("doc_id", "source", "lang", "text"))
    got = prove_rows(rows).collect()
    assert len(got) == odd_docs.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert prove_rows(rows.limit(0)).count() == 0
    [row] = spark.createDataFrame([(None, "é", "")], "a long, b string, c string").select(row_digest("a", "b", "c").alias("d")).collect()
    assert row.d == sha256("-2:é0:".encode()).hexdigest()
