"""Quality rules for texts, with repetition measured on suffix arrays.

The suffixes of a text, as sequences of words, are sorted.  Neighbours in that
order share the longest beginnings, so the shared lengths give every maximal
repeated passage.  The passages' spans are united, and a text fails if they
cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"


class _SharedLengths:
    """Shared lengths of neighbours in a growing order, with the least of any stretch."""

    def __init__(self, n: int):
        self.size = 1 << n.bit_length()
        self.least = np.full(2 * self.size, np.iinfo(np.int32).max, np.int32)

    def put(self, places: np.ndarray, lengths: np.ndarray) -> None:
        """Set the length that each place shares with the one before it."""
        self.least[self.size + places] = lengths
        level = self.size
        while level > 1:
            np.minimum(self.least[level:2 * level:2], self.least[level + 1:2 * level:2], out=self.least[level // 2:level])
            level //= 2

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How much places ``a`` and ``b`` share, ``a`` before ``b``."""
        found = np.full(len(a), np.iinfo(np.int32).max, np.int32)
        low, high, open_ = a + 1 + self.size, b + 1 + self.size, np.arange(len(a))
        while len(open_):
            for side, node in ((low & 1, low), (high & 1, high - 1)):
                odd = side == 1
                found[open_[odd]] = np.minimum(found[open_[odd]], self.least[node[odd]])
            low, high = (low + 1) >> 1, high >> 1
            more = low < high
            low, high, open_ = low[more], high[more], open_[more]
        return found


def repeated_lengths(codes: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """For every word, how many words from it on stand elsewhere in its text as
    well; 0 if fewer than ``least``.

    ``codes`` are word numbers and ``text`` the (ascending) text of each.  Many
    texts are sorted together: a suffix starts with its text's number, so only
    suffixes of one text are alike.  Each round doubles the length compared and
    sorts only what is still tied.  Two neighbours that a round tells apart share
    that length and what the suffixes behind it share, which earlier rounds found.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(np.bincount(text))
    rank = np.zeros(n, dtype=np.int32)
    shared = _SharedLengths(n)
    tied, key, length = np.arange(n, dtype=np.int32), text.astype(np.int64) * (int(codes.max()) + 1) + codes, 0
    while len(tied):
        order = np.argsort(key, kind="stable")
        key, tied = key[order], tied[order]
        del order
        place = np.arange(len(tied), dtype=np.int32)
        old = rank[tied]
        new_group = np.diff(key, prepend=key[0] - 1) != 0
        old_group = np.diff(old, prepend=old[0] - 1) != 0
        head = np.maximum.accumulate(np.where(new_group, place, 0))
        new = old + head - np.maximum.accumulate(np.where(old_group, place, 0))
        split = np.flatnonzero(new_group & ~old_group)
        lengths = np.full(len(split), length, np.int32)
        if length:
            # Keys hold the ranks behind the compared words, and 0 at a text's end.
            before, after = key[split - 1] % (n + 1) - 1, key[split] % (n + 1) - 1
            inside = before >= 0
            lengths[inside] += shared.between(before[inside], after[inside])
        shared.put(new[split], lengths)
        rank[tied] = new
        length = 2 * length or 1
        tied = tied[~(new_group & np.append(new_group[1:], True))]
        behind = tied.astype(np.int64) + length
        inside = behind < ends[text[tied]]
        key = rank[tied].astype(np.int64) * (n + 1)
        key[inside] += rank[behind[inside]] + 1
    lengths = np.append(shared.least[shared.size:shared.size + n], 0)
    lengths[0] = 0
    repeated = np.maximum(lengths[rank], lengths[rank + 1])
    return np.where(repeated >= least, repeated, 0).astype(np.int64)


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, equal for equal words, and the word's text."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    text = np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(split).to_numpy())
    own = split.flatten()
    filled = pc.greater(pc.binary_length(own), 0)
    codes = own.filter(filled).dictionary_encode().indices.to_numpy()
    return codes, text[filled.to_numpy(zero_copy_only=False)]


def _repeated_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_measures(texts: list[bytes], least: int = 8) -> dict[str, np.ndarray]:
    """Counts for each text; repeats are passages of ``least`` or more words."""
    codes, text = word_codes(texts)
    n_words = np.bincount(text, minlength=len(texts)).astype(np.int64)
    repeated = repeated_lengths(codes, text, least)
    at = np.flatnonzero(repeated)
    change = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + repeated[at], minlength=len(codes) + 1)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, text, repeated)
    return {
        "n_words": n_words,
        "word_chars": np.array([len(raw.decode("utf-8", "replace")) - sum(raw.count(c) for c in _BLANKS) for raw in texts], dtype=np.int64),
        "n_symbols": np.array([sum(raw.count(c) for c in _SYMBOLS) for raw in texts], dtype=np.int64),
        "n_dup_lines": np.array([_repeated_lines(raw) for raw in texts], dtype=np.int64),
        "n_repeat_words": np.bincount(text[np.cumsum(change)[:-1] > 0], minlength=len(texts)).astype(np.int64),
        "longest_repeat": longest,
    }


def quality_rules(docs: DataFrame, min_words: int = 20, max_repeated: float = 0.3, max_longest: int = 200,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeated`` of the words in 8-word windows that occur again in the
    text.  ``kept`` also asks that no repeated passage has more than
    ``max_longest`` words.  Whole texts are read.  A null or empty text has no
    words and fails; repeated rows each get a row; other columns are not read.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = text_measures(raw_texts(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(found[name]) for name in names)], names=["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in names)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    return (rows.mapInArrow(measure, schema)
            .select(F.col("id").alias(id_col), *names[:-1], failed.alias("base_failed"),
                    (~failed & (F.col("longest_repeat") <= max_longest)).alias("kept"), "longest_repeat"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is fit for training."""
    return quality_rules(documents(spark, data_dir))
