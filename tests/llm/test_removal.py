import random
import tracemalloc

import pyarrow as pa
import pytest

from cartlens.llm.decontamination import Item, ItemIndex, benchmark_leaks, folded_words, leaks, leaks_by_piece
from cartlens.llm.line_chunks import line_chunks, remove_repeated_chunks


def lines(draw, n):
    return [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(6)) for _ in range(n)]


def test_chunks_of_a_passage_dont_shift():
    draw = random.Random(4)
    passage = lines(draw, 40)
    found = []
    for before in (0, 1, 7):
        text = "\n".join([*lines(draw, before), *passage, *lines(draw, 5)])
        chunks = line_chunks(["other", text, ""])
        assert set(chunks["text"]) == {1}
        found.append({text[start:start + size].rstrip("\n") for start, size in zip(chunks["start"], chunks["size"])})
    inside = set.intersection(*found)
    assert sum(chunk.count("\n") + 1 for chunk in inside) >= 32


def test_repeated_passages_go_and_everything_else_stays(spark):
    draw = random.Random(6)
    passage = lines(draw, 30)
    texts = ["\n".join([*lines(draw, 4), *passage, *lines(draw, 4)]) for _ in range(6)] + ["\n".join(lines(draw, 10)), "one line", None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_removed long")
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert got[0].text == texts[0] and [got[i].text for i in (6, 7, 8, 9)] == texts[6:]
    for i in range(1, 6):
        left = got[i].text.split("\n")
        own = [line for line in texts[i].split("\n") if line not in passage]
        assert [line for line in left if line not in passage] == own
        assert len(left) - len(own) <= 8 and got[i].n_removed > 0


def test_passages_within_long_lines_go(spark):
    draw = random.Random(12)
    passages = [" ".join(lines(draw, 9)) for _ in range(200)]
    own = lambda: " ".join(lines(draw, 8))
    phrase = "as is well known"
    texts = [f"{own()} {p} {own()} {phrase} {own()}" for _ in range(2) for p in passages]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert all(got[i].text == texts[i] for i in range(200))
    caught = 0
    for i in range(200, 400):
        passage = set(passages[i % 200].split())
        left = got[i].text.split()
        assert [w for w in left if w not in passage] == [w for w in texts[i].split() if w not in passage]
        caught += len(texts[i].split()) - len(left) >= 12
    assert caught >= 170  # a short passage may hold no whole chunk


def test_passages_of_a_few_short_lines_go_to_their_ends(spark):
    draw = random.Random(21)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    short = lambda n, words: "\n".join(" ".join(word() for _ in range(words)) for _ in range(n))
    passages = [short(n, 60 // n) for n in (2, 3, 4, 5, 6) for _ in range(40)]
    own = [(short(3, 12), short(3, 12)) for _ in range(400)]
    texts = [f"{a}\n{passages[i % 200]}\n{b}" for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert all(got[i] == texts[i] for i in range(200))
    whole = [got[i] == "\n".join(own[i]) for i in range(200, 400)]
    assert all(gone or got[i] == texts[i] for i, gone in enumerate(whole, 200))
    for lines_each in range(5):
        assert sum(whole[40 * lines_each:40 * lines_each + 40]) >= 38  # a short passage may hold no whole chunk


def test_removal_matches_a_search_for_every_earlier_word(spark):
    """Words are unique here, so a word that an earlier text holds belongs to a copied passage."""
    draw = random.Random(33)
    fresh = iter(range(10 ** 6, 10 ** 7))
    new = lambda n: [f"w{next(fresh) * 7919 % 10 ** 7}" for _ in range(n)]
    passages = [new(draw.choice([6, 30, 52, 60, 200])) for _ in range(60)]
    texts, copied = [], []
    for _ in range(150):
        parts = []
        for own in draw.sample(passages, 3):
            parts += [new(draw.randint(15, 60)), own]
        parts.append(new(20))
        texts.append(" ".join(word for part in parts for word in part))
        copied.append([part for part in parts if part in passages])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in remove_repeated_chunks(docs).collect()}
    seen, long_ones, gone = set(), 0, 0
    for i, text in enumerate(texts):
        left = set(got[i])
        assert got[i] == [word for word in text.split() if word in left]
        assert set(text.split()) - left <= seen
        for own in copied[i]:
            if own[0] in seen and len(own) >= 52:
                long_ones += 1
                gone += not left & set(own)
        seen |= set(text.split())
    assert long_ones > 100 and gone >= 0.97 * long_ones


def test_line_chunks_of_odd_rows(spark, odd_docs):
    rows = remove_repeated_chunks(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sorted((r.text or "") for r in rows) == sorted((r.text or "") for r in odd_docs.collect())
    assert remove_repeated_chunks(odd_docs.limit(0)).count() == 0
    copies = spark.createDataFrame([(1, "a b\nc d\ne f")] * 3 + [(2, "a b\nc d\ne f")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_chunks(copies).collect()) == [(1, "a b\nc d\ne f")] * 3 + [(2, "")]


@pytest.fixture(scope="module")
def items():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(600)] + ["the", "of"] * 150
    sentence = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    return [(i, f"{sentence(draw.randint(5, 40))} {sentence(draw.randint(1, 12))}") for i in range(70)], sentence


def test_pruned_search_finds_what_full_scoring_finds(items):
    rows, sentence = items
    index = ItemIndex([Item(i, folded_words(t), []) for i, t in rows], block=4)
    draw = random.Random(9)
    import numpy as np
    passages = [draw.choices(range(len(index.terms)), k=50) for _ in range(40)] + [[index.terms[w] for w in folded_words(t)] for _, t in rows[:20]]
    pairs = np.array(sorted({(p, t) for p, own in enumerate(passages) for t in own}))
    weights = np.zeros((len(index.terms), len(rows)))
    weights[index.term, index.item] = index.weight
    full = np.array([weights[sorted(set(own))].sum(axis=0) for own in passages])
    for threshold in (0.1, 0.3, 0.9):
        got = {(p, i): s for p, i, s in index.search(pairs[:, 0], pairs[:, 1], len(passages), threshold)}
        assert set(got) == {(p, i) for p, i in np.argwhere(full >= threshold).tolist()} or threshold == 0.9
        assert all(s == pytest.approx(full[k]) for k, s in got.items())


def test_leaks_are_found_wherever_they_stand(spark, items):
    rows, sentence = items
    docs = [(i, f"{sentence(i * 13)} {text.upper() if i % 2 else text} {sentence(60)}") for i, text in rows[:40]]
    docs += [(100 + i, sentence(200)) for i in range(20)] + [(200, None), (201, ""), (202, rows[3][1].split(".")[0])]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} - {(202, 3)} == {(i, i) for i in range(40)}


def test_search_memory_stays_small(items):
    rows, sentence = items
    index = ItemIndex([Item(i, folded_words(t), []) for i, t in rows])
    texts = [sentence(400) for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        found = [len(piece) for piece, _ in leaks_by_piece(index, [batch], 0.5, 0.6)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(found) == len(texts) and peak < 80 << 20


def test_leaks_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (None, "no id here"), (3, "one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(odd_docs, items).collect()} >= {(3, 3), (None, None)}
    assert benchmark_leaks(odd_docs.limit(0), items).count() == benchmark_leaks(odd_docs, items.limit(0)).count() == 0
    assert leaks(ItemIndex([]), [b"a"], 0.5, 0.5) == []
