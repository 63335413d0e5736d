import random
import re

import numpy as np
import xxhash

from cartlens.llm import near_duplicates
from cartlens.llm.near_duplicates import allocate, bit_counts, close_pairs, document_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(own[i:i + 4]) for i in range(max(len(own) - 3, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over fingerprints at most 4 bits apart."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            least = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
            if least < group[a]:
                group[a], changed = least, True
    return group


def test_documents_match_brute_force(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    texts = {k: v for k, v in texts.items() if k is not None}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    for row in document_near_duplicates(spark, tables).collect():
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", groups[row.doc_id])


def test_every_close_pair_is_found_whatever_the_distance(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(150)}
    for value in list(values)[:100]:
        for flips in range(1, 8):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(i, s) for i, s in enumerate(signed)], "node long, fingerprint long")
    bits = dict(enumerate(signed.values()))
    for distance in (1, 3, 4, 6):
        want = {frozenset((a, b)) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= distance}
        got = [frozenset(r) for r in close_pairs(table, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_thresholds_follow_the_pigeonhole_sum_and_the_table_size():
    both = np.full((64, 64), 0.25)
    np.fill_diagonal(both, 0.5)
    for n in (1000, 10_000_000, 10_000_000_000):
        plan = allocate(n, both * n, 4)
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)
    small, large = allocate(1000, both * 1000, 4), allocate(10 ** 9, both * 10 ** 9, 4)
    assert min(len(bits) for bits, _ in large) > min(len(bits) for bits, _ in small)


def test_odd_rows(spark, odd_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    empty = [r for r in rows if r.doc_id in (0, 1, 2)]
    assert {(r.fingerprint, r.component_id) for r in empty} == {("0" * 16, 0)}
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0
    assert fingerprint(b"") == 0 and bit_counts(spark.createDataFrame([], "fingerprint long")).sum() == 0


def test_rows_without_an_id_link_others_and_texts_under_one_id_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "fingerprints", lambda docs, width: docs.select("doc_id", "fingerprint"))
    far = 0x0F0F_F0F0_1234_5678
    rows = [(1, 0), (None, 0b111), (2, 0b1111111), (5, far), (5, 0b1 << 40), (3, far ^ 1), (None, 0x7777_0000_7777_0000)]
    got = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"), distance=4).collect()}
    assert got == {(1, 0): 1, (None, 0b111): 1, (2, 0b1111111): 1, (5, 1 << 40): 1, (5, far): 3, (3, far ^ 1): 3, (None, 0x7777_0000_7777_0000): None}
