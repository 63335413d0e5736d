"""Finding benchmark items inside training documents.

The items are kept in an inverted index with BM25 weights.  Every passage of
every document is a query.  Upper bounds, first for a term over all items and
then for a term within a block of items, leave out what can't reach the
threshold (block-max WAND); the rest is scored exactly.  A passage above the
threshold leaks an item if it holds enough word sequences of both the item's
question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SEQUENCE = 3


@dataclass(frozen=True)
class Item:
    item_id: object
    question: list[bytes]
    answer: list[bytes]


def folded_words(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_SPACED).split()


def _sequences(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def overlaps(item: Item, passage: list[bytes]) -> tuple[float, float]:
    """Shares of the question's and of the answer's word sequences that stand
    in ``passage``.  A part too short for one takes in words of the other."""
    both = item.question + item.answer
    width = min(_SEQUENCE, len(both))
    held = _sequences(passage, width)
    question = _sequences(item.question if len(item.question) >= width else both[:width], width)
    answer = _sequences(item.answer if len(item.answer) >= width else both[-width:], width)
    return len(question & held) / len(question), len(answer & held) / len(answer)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    offset = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return offset + np.arange(counts.sum())


class ItemIndex:
    """BM25 inverted index of benchmark items with block maxima.

    Weights are divided by the item's score for its own text, so that a passage
    with all of an item's words scores 1 for it, and one threshold suits all.
    """

    def __init__(self, items: list[Item], k1: float = 1.2, b: float = 0.75, block: int = 16):
        self.items = [item for item in items if item.question or item.answer]
        texts = [Counter(item.question + item.answer) for item in self.items]
        holders = Counter(word for text in texts for word in text)
        self.terms = {word: i for i, word in enumerate(sorted(holders))}
        mean = np.mean([text.total() for text in texts]) if texts else 1
        postings = []
        for i, text in enumerate(texts):
            norm = k1 * (1 - b + b * text.total() / mean)
            weights = {w: np.log1p((len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (k1 + 1) / (n + norm) for w, n in text.items()}
            total = sum(weights.values())
            postings += [(self.terms[w], i, value / total) for w, value in weights.items()]
        postings.sort()
        self.block = block
        self.term = np.array([p[0] for p in postings], dtype=np.int64)
        self.item = np.array([p[1] for p in postings], dtype=np.int64)
        self.weight = np.array([p[2] for p in postings])
        # A run of postings with one term and one block of items has one maximum.
        pair = self.term * (len(texts) // block + 1) + self.item // block
        self.run_start = np.flatnonzero(np.diff(pair, prepend=-1))
        self.run_length = np.diff(self.run_start, append=len(pair))
        self.run_block = self.item[self.run_start] // block
        self.run_max = np.maximum.reduceat(self.weight, self.run_start) if postings else np.zeros(0)
        of_run = self.term[self.run_start]
        self.term_start = np.searchsorted(of_run, np.arange(len(self.terms)))
        self.term_runs = np.searchsorted(of_run, np.arange(len(self.terms)), side="right") - self.term_start
        self.term_max = np.maximum.reduceat(self.run_max, self.term_start) if postings else np.zeros(0)
        self.longest = max((text.total() for text in texts), default=0)

    def search(self, passage: np.ndarray, term: np.ndarray, n_passages: int, threshold: float) -> list[tuple[int, int, float]]:
        """``(passage, item, score)`` for all scores at or above ``threshold``;
        ``passage`` and ``term`` are the distinct pairs of both."""
        bound = np.bincount(passage, self.term_max[term], minlength=n_passages)
        open_ = bound[passage] >= threshold
        passage, term = passage[open_], term[open_]
        runs = _ranges(self.term_start[term], self.term_runs[term])
        by_block = np.repeat(passage, self.term_runs[term]) * (len(self.items) // self.block + 1) + self.run_block[runs]
        blocks, which = np.unique(by_block, return_inverse=True)
        open_ = np.bincount(which, self.run_max[runs], minlength=len(blocks))[which] >= threshold
        runs, owner = runs[open_], by_block[open_] // (len(self.items) // self.block + 1)
        posting = _ranges(self.run_start[runs], self.run_length[runs])
        pairs, which = np.unique(np.repeat(owner, self.run_length[runs]) * len(self.items) + self.item[posting], return_inverse=True)
        scores = np.bincount(which, self.weight[posting], minlength=len(pairs))
        hit = scores >= threshold
        return [(int(p // len(self.items)), int(p % len(self.items)), float(s)) for p, s in zip(pairs[hit], scores[hit])]


def leaks(index: ItemIndex, texts: list[bytes], threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
    """``(text, item, score, question overlap, answer overlap)`` of every leak,
    each pair of text and item once."""
    if not index.items:
        return []
    length = max(index.longest, 8)
    step = (length + 1) // 2
    words, passages, terms, starts, n_passages = [], [], [], [], 0
    find = index.terms.get
    for i, raw in enumerate(texts):
        own = folded_words(raw.decode("utf-8", "replace"))
        words.append(own)
        term = np.fromiter((find(word, -1) for word in own), dtype=np.int64, count=len(own))
        at = np.flatnonzero(term >= 0)
        # Passages of `length` words begin every `step` words, so each word is in two.
        last = max((len(own) - 1) // step, 0)
        for shift in (0, 1):
            number = at // step - shift
            passages.append(np.maximum(number, 0) + n_passages)
            terms.append(term[at])
        starts += [(i, k * step) for k in range(last + 1)]
        n_passages += last + 1
    pairs = np.unique(np.concatenate(passages) * len(index.terms) + np.concatenate(terms))
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, item, score in index.search(pairs // len(index.terms), pairs % len(index.terms), n_passages, threshold):
        text, start = starts[passage]
        shares = overlaps(index.items[item], words[text][max(start - length, 0):start + 2 * length])
        if min(shares) >= overlap:
            best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *shares))
    return [(*key, *value) for key, value in sorted(best.items())]


def split_answer(text: str) -> tuple[str, str]:
    """Question and answer of an item that comes as one text: the last
    sentence is the answer."""
    cut = max((m.end() for m in re.finditer(r"[.?!]\s+(?=\S)", text)), default=0)
    return text[:cut], text[cut:]


def item_blocks(items: DataFrame, per_block: int = 20_000, text_col: str = "text", id_col: str = "item_id") -> Iterator[ItemIndex]:
    """Indexes of at most ``per_block`` items each, one at a time, so what a
    task holds is bounded however many items there are.  Items without text
    are left out; items with the same text are looked for separately."""
    rows, block = items.where(F.col(text_col).isNotNull()).select(id_col, text_col), []
    for item_id, text in rows.orderBy(id_col, text_col).toLocalIterator():
        question, answer = split_answer(text)
        block.append(Item(item_id, folded_words(question), folded_words(answer)))
        if len(block) == per_block:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def leaks_by_piece(index: ItemIndex, batches: Iterable[pa.RecordBatch], threshold: float, overlap: float) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Pieces of the batches with their ``leaks``.  Words and passages take many times the
    memory of their text, so pieces are small."""
    for batch in pieces(batches, "text", max_bytes=1 << 19, max_rows=256):
        yield batch, leaks(index, raw_texts(batch, "text"), threshold, overlap)


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for each
    benchmark item that a document holds.

    Whole texts are searched, in passages as long as the longest item.  Null
    and empty texts hold nothing; repeated rows repeat their leaks; without
    items, or without documents, there are none.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text").where("text is not null")
    id_type, item_type = (f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    item_arrow = pa.string() if item_type == "string" else pa.int64()
    for index in item_blocks(items):
        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch, hits in leaks_by_piece(index, batches, threshold, overlap):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int32())),
                    pa.array([index.items[h[1]].item_id for h in hits], item_arrow),
                    *(pa.array([h[k] for h in hits], pa.float64()) for k in (2, 3, 4))],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
