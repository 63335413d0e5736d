import random
import re
import tracemalloc

from cartlens.llm.quality import document_quality, quality_rules, text_measures


def plain(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def longest(own):
    """The longest passage that stands twice in a list of words."""
    return max((k for a in range(len(own)) for b in range(a + 1, len(own)) for k in range(8, len(own) - b + 1) if own[a:a + k] == own[b:b + k]), default=0)


def test_documents_match_brute_force(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_quality(spark, tables).collect():
        want = plain(texts[row.doc_id])
        assert tuple(row[1:6]) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_repeats_of_random_words_match_brute_force():
    draw = random.Random(5)
    texts = []
    for _ in range(60):
        own = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(0, 60))
        if len(own) > 20:
            own += own[3:3 + draw.randint(5, 17)]
        texts.append(own)
    got = text_measures([" ".join(own).encode() for own in texts])
    assert got["n_repeat_words"].tolist() == [plain(" ".join(own))[4] for own in texts]
    assert got["longest_repeat"].tolist() == [longest(own) for own in texts]


def test_long_repetitive_texts_take_little_memory():
    tracemalloc.start()
    got = text_measures([b"word " * 1_000_000, b"a b c"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got["n_repeat_words"].tolist() == [1_000_000, 0] and got["longest_repeat"].tolist() == [999_999, 0]
    assert peak < 150 << 20


def test_odd_rows(spark, odd_docs):
    rows = quality_rules(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_words == 0 and r.base_failed and not r.kept for r in rows if r.doc_id in (0, 1, 2))
    assert quality_rules(odd_docs.limit(0)).count() == 0
