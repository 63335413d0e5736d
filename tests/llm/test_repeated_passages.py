import random

import numpy as np
import pytest

from cartlens.llm import repeated_passages
from cartlens.llm.repeated_passages import contexts, maximal_repeats, remove_repeated_passages


def plainly_removed(rows, least):
    """Removed bytes of each text by looking every string up in a dictionary."""
    first = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - least + 1):
            first[t[k:k + least]] = min(first.get(t[k:k + least], i), i)
    found = []
    for i, t in texts:
        gone = set()
        for k in range(len(t) - least + 1):
            if first[t[k:k + least]] < i:
                gone.update(range(k, k + least))
        found.append((t, gone))
    return found


def check(spark, rows, least=50):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed])
                 for r in remove_repeated_passages(docs, least).collect())
    want = []
    for (i, _), (text, gone) in zip(rows, plainly_removed(rows, least)):
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        starts = [k for k in sorted(gone) if k - 1 not in gone]
        ends = [k + 1 for k in sorted(gone) if k + 1 not in gone]
        want.append((-1 if i is None else i, len(text), kept, list(zip(starts, ends))))
    assert got == sorted(want)


def made_up_texts(seed, n):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randint(1, 6)))
    prose = lambda k: " ".join(word() for _ in range(k))
    passages = [prose(draw.randint(8, 60)) for _ in range(n // 4)]
    texts = []
    for _ in range(n):
        parts = [prose(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            p = draw.choice(passages)
            a = draw.randint(0, len(p) // 2)
            parts += [p[a:draw.randint(a, len(p))], prose(draw.randint(0, 20))]
        texts.append(" ".join(parts))
    return texts + draw.choices(texts, k=n // 5)


@pytest.mark.parametrize("least", [24, 50])
def test_same_as_looking_up_every_string(spark, least):
    texts = made_up_texts(least, 120)
    order = random.Random(1).sample(range(1000), len(texts))
    check(spark, list(zip(order, texts)), least)


def test_common_grams_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_COMMON", 2)
    check(spark, list(enumerate(made_up_texts(5, 80))))


def test_odd_rows(spark, odd_docs):
    long = "0123456789 " * 400
    rows = [(1, None), (2, ""), (3, long), (3, long), (4, "x" + long[3:]), (None, "a" * 300), (None, "a" * 300), (5, "a" * 51), (5, "b" + "a" * 49),
            (6, "é" * 80), (7, "x" + "é" * 40), (8, "\x00" * 90), (9, "\x00" * 60 + "a"), (-4, "ends with " + "\x00" * 55)]
    check(spark, rows)
    assert remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_each_window_lies_in_one_context():
    texts = [t.encode() for t in ["", "short", *made_up_texts(9, 10), "a" * 700]]
    padded, text, start, size, gram = contexts(texts, 50)
    begins = np.cumsum([0, *map(len, texts)])
    windows = sorted(int(s) + k for s, n in zip(start, size) for k in range(n))
    assert windows == [b + k for b, t in zip(begins, texts) for k in range(len(t) - 49)]
    grams = {}
    for s, n, g in zip(start.tolist(), size.tolist(), gram.tolist()):
        for k in range(s, s + n):
            assert grams.setdefault(padded[k:k + 50], g) == g


def test_maximal_repeats_have_all_their_occurrences():
    text = b"abracadabra abracadabra! cadabra abr\x00\x00a\x00"
    n = len(text)
    at = np.arange(n)
    before = np.array([256, *text[:-1]])
    order, repeats = maximal_repeats(text, at, n - at, before, 2)
    got = {(text[order[first]:order[first] + length], tuple(sorted(order[first:last + 1].tolist()))) for length, first, last in repeats.tolist()}
    want = set()
    for a in range(n):
        for b in range(a + 2, n):
            part = text[a:b]
            places = [k for k in range(n - len(part) + 1) if text[k:k + len(part)] == part]
            lefts = {text[k - 1] if k else -1 for k in places}
            rights = {text[k + len(part)] if k + len(part) < n else -1 for k in places}
            if len(places) > 1 and len(lefts) > 1 and len(rights) > 1:
                want.add((part, tuple(places)))
    assert got == want
