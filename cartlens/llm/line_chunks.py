"""Removal of passages that other documents hold as well.

A text is cut into short pieces at its line breaks and after words that a hash of
their last letters picks, and the pieces into chunks where the rolling hash over
neighbouring piece hashes has a local minimum.  A cut depends on a few words around
it only, so a passage is cut alike wherever it stands and however its lines break
off.  Chunks whose hashes occur again are joined to runs, a run is compared with its
first occurrence, and from there on word by word to the passage's true ends.  The
first occurrence stays and the others go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts
from cartlens.session import discard, materialize

_BASE = 0x9E3779B97F4A7C15
_MIX = 0xBF58476D1CE4E5B9
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A piece ends after every third word on average.
_WORDS = 3
_BLANKS = " \t\n\v\f\r"
_ONE_BLANK = str.maketrans(dict.fromkeys(_BLANKS, " "))
_COLUMNS = ("text", "start", "size", "before", "after", "hash")
#: Chunks that occur more often than this are compared in several tasks.
_ROWS_A_PART = 2000


def _powers(base: int, places: np.ndarray) -> np.ndarray:
    """The power of ``base`` for each place, as a product of two from short tables."""
    def table(step: int, n: int) -> np.ndarray:
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, step, np.uint64))))
    high = table(pow(base, 1024, 1 << 64), int(places[-1]) >> 10)
    return table(base, 1023)[places & 1023] * high[places >> 10]


def rolling_hashes(hashes: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """A polynomial hash of each ``window`` neighbouring piece hashes, from the
    first piece on; the last few windows of a text are shorter."""
    rolled = hashes.copy()
    for k in range(1, min(window, len(hashes))):
        rolled[:-k] += np.where(text[k:] == text[:-k], hashes[k:] * np.uint64(pow(_BASE, k, 1 << 64)), np.uint64(0))
    return rolled


def _piece_starts(codes: np.ndarray, blank: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each piece starts: at every line, and after the picked words."""
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    ends = ends[ends - text_starts[np.searchsorted(text_starts, ends, side="right") - 1] > 3]
    letters = sum(codes[ends - k].astype(np.uint64) << np.uint64(16 * (k - 1)) for k in range(1, 5))
    picked = (letters * np.uint64(_BASE)) >> np.uint64(32) < (1 << 32) // _WORDS
    starts = np.zeros(len(codes) + 1, bool)
    starts[0] = True
    starts[1:] = codes == 10
    starts[ends[picked] + 1] = True
    return np.flatnonzero(starts[:-1])


def line_chunks(texts: list[str], window: int = 2) -> dict[str, np.ndarray]:
    """Each chunk with two or more pieces that hold words.

    ``text`` is the text's place in the list, and the chunk takes ``size``
    characters from ``start`` on.  The two chunks before and after it take
    ``before`` and ``after`` characters.  ``hash`` covers its characters without
    the blanks at its end.  Neighbouring chunks don't overlap.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    # A line break ends every text, so no piece or word reaches into the next.
    codes = np.frombuffer("".join(f"{text}\n" for text in texts).encode("utf-32-le", "replace"), np.uint32)
    text_starts = np.cumsum(lengths + 1) - lengths - 1
    text_ends = text_starts + lengths
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = _piece_starts(codes, blank, text_starts)
    text = np.searchsorted(text_starts, starts, side="right") - 1
    inside = starts < text_ends[text]
    starts, text = starts[inside], text[inside]
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in _COLUMNS}
    ends = np.minimum(np.append(starts[1:], len(codes)), text_ends[text])

    # The hash of characters a to b is a difference of sums, moved to power 0.
    sums = np.zeros(len(codes) + 1, np.uint64)
    places = np.arange(len(codes), dtype=np.int32)
    np.cumsum(codes * _powers(_BASE, places), out=sums[1:])
    last_word = np.maximum.accumulate(np.where(blank, 0, places + 1))

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        b = np.maximum(a, last_word[b - 1])
        value = (sums[b] - sums[a]) * _powers(_INVERSE, a) + (b - a).astype(np.uint64)
        # The low bits of a product depend on low bits only: mix in the high ones.
        value = (value ^ (value >> np.uint64(32))) * np.uint64(_MIX)
        return value ^ (value >> np.uint64(29))

    rolled = rolling_hashes(hashed(starts, ends), text, window)
    first = np.append(True, text[1:] != text[:-1])
    cut = first.copy()
    cut[1:-1] |= (rolled[1:-1] < rolled[:-2]) & (rolled[1:-1] <= rolled[2:]) & ~first[2:]
    bounds = np.flatnonzero(cut)
    has_word = last_word[ends - 1] > starts
    kept = np.add.reduceat(has_word, bounds, dtype=np.int64) > 1
    text, at = text[bounds], starts[bounds]
    end = np.append(ends[bounds[1:] - 1], ends[-1])
    place = np.arange(len(at))
    low, high = np.searchsorted(text, text, side="left"), np.searchsorted(text, text, side="right") - 1
    before, after = at - at[np.maximum(place - 2, low)], end[np.minimum(place + 2, high)] - end
    columns = text, at - text_starts[text], end - at, before, after, hashed(at, end).view(np.int64)
    return {name: column[kept] for name, column in zip(_COLUMNS, columns)}


def chunk_table(docs: DataFrame, window: int = 2) -> DataFrame:
    """``(doc_id, text_key, start, size, before, after, hash)`` for every chunk."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", max_bytes=1 << 19):
            chunks = line_chunks([raw.decode("utf-8", "replace") for raw in raw_texts(batch, "text")], window)
            index = pa.array(chunks["text"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(index), batch.column("text_key").take(index),
                *(pa.array(chunks[name].astype(np.int32)) for name in _COLUMNS[1:-1]), pa.array(chunks["hash"])],
                names=["doc_id", "text_key", *_COLUMNS[1:]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.hash("text").alias("text_key"))
            .mapInArrow(cut, f"doc_id {id_type}, text_key int, start int, size int, before int, after int, hash long"))


def repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """The rows of ``chunk_table`` whose hash repeats, and the number of ``parts``
    that a join deals the rows of this hash to.  Hashes are counted alone first;
    most occur once, so few are left to join the chunks with."""
    chunks = materialize(chunk_table(docs, window), "line-chunks")
    repeated = materialize(chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
                           .select("hash", F.ceil(F.col("_times") / _ROWS_A_PART).cast("int").alias("parts")), "line-hashes-repeated")
    again = materialize(chunks.join(repeated, "hash"), "line-chunks-repeated")
    discard(chunks)
    discard(repeated)
    return again


def copied_runs(again: DataFrame) -> DataFrame:
    """Neighbouring chunks whose first occurrences are neighbours as well, as one row:
    the copy's place with ``start``, ``end`` and number of ``chunks``, and that of its
    original as ``first_id``, ``first_key`` and ``_span``.  An original itself has no row."""
    text = ["doc_id", "text_key"]
    first = (again.groupBy("hash").agg(F.min(F.struct(*text, "start", "size", "before", "after")).alias("_f"))
             .select("hash", F.col("_f.doc_id").alias("first_id"), F.col("_f.text_key").alias("first_key"), F.col("_f.start").alias("first_start"),
                     (F.col("_f.start") + F.col("_f.size")).alias("first_end"), F.col("_f.before").alias("before"), F.col("_f.after").alias("after")))
    itself = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")) & (F.col("start") == F.col("first_start"))
    in_text = Window.partitionBy(*text).orderBy("start")

    last = F.col("_last")
    follows = ((F.col("start") == last["start"] + last["size"]) & F.col("first_id").eqNullSafe(last["first_id"])
               & (F.col("first_key") == last["first_key"]) & (F.col("first_start") - F.col("start") == last["first_start"] - last["start"]))
    copies = (again.select(*text, "start", "size", "hash", "parts").join(first, "hash").where(~itself)
              # Rows that repeat an id and text bring each chunk again: one of them counts.
              .withColumn("_last", F.lag(F.struct("start", "size", "first_id", "first_key", "first_start")).over(in_text))
              .where(~F.col("start").eqNullSafe(last["start"]))
              .withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_text)))
    runs = copies.groupBy(*text, "_run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"), F.count(F.lit(1)).cast("int").alias("chunks"),
        F.min("parts").alias("parts"), F.min("first_id").alias("first_id"), F.min("first_key").alias("first_key"),
        F.min("first_start").alias("first_start"), F.max("first_end").alias("first_end"),
        F.min_by("before", "start").alias("before"), F.max_by("after", "start").alias("after"))
    span = F.struct(F.xxhash64("first_id", "first_key", "first_start", "first_end").alias("key"), F.col("first_start").alias("start"),
                    F.col("first_end").alias("end"), "before", "after", "parts")
    return runs.select(*text, "start", "end", "chunks", "first_id", "first_key", span.alias("_span"))


def _first_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each of a text's ``_spans`` with its characters and those around it."""
    for batch in pieces(batches, "text"):
        rows = []
        for raw, spans in zip(raw_texts(batch, "text"), batch.column("_spans").to_pylist()):
            text = raw.decode("utf-8", "replace")
            for s in spans:
                a, b = s["start"], s["end"]
                rows.append((s["key"], s["parts"], text[a - s["before"]:a], text[a:b].rstrip(_BLANKS), text[b:b + s["after"]]))
        columns = list(zip(*rows)) or [()] * 5
        kinds = pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["key", "parts", "left", "body", "right"])


def shared_words(own: str, other: str) -> int:
    """How many characters two texts share from their start on, in whole words."""
    n, step, most = 0, 8, min(len(own), len(other))
    while n < most and own[n:min(n + step, most)] == other[n:min(n + step, most)]:
        n, step = min(n + step, most), 2 * step
    most = min(n + step, most)
    while n < most:
        middle = (n + most + 1) // 2
        n, most = (middle, most) if own[n:middle] == other[n:middle] else (n, middle - 1)
    if all(n == len(text) or text[n] in _BLANKS for text in (own, other)):
        return n
    return max(0, *(own.rfind(blank, 0, n) for blank in _BLANKS))


class Copy(NamedTuple):
    """A run of ``chunks`` in a text, with the ``body`` of its first occurrence and what stands around that."""
    start: int
    end: int
    chunks: int
    left: str
    body: str
    right: str


def shared_passages(text: str, copies: list[Copy], min_size: int) -> list[tuple[int, int, int]]:
    """The passages of ``text`` around runs of chunks that occurred before: ``start``,
    ``end`` and the number of ``chunks``.  Between chunks, a line break is as good as a blank.  One without two whole lines and with
    fewer than ``min_size`` characters is a common phrase rather than a copy."""
    found: list[list[int]] = []
    for start, end, chunks, left, body, right in sorted(copies):
        own = text[start:end].rstrip(_BLANKS)
        if own != body and own.translate(_ONE_BLANK) != body.translate(_ONE_BLANK):
            continue  # different chunks with one hash
        if left:
            start -= shared_words(text[max(0, start - len(left) - 1):start][::-1], left[::-1])
        if right:
            end += shared_words(text[end:end + len(right) + 1], right)
        if found and start <= found[-1][1]:
            found[-1] = [min(start, found[-1][0]), max(end, found[-1][1]), found[-1][2] + chunks]
        else:
            found.append([start, end, chunks])
    passages = []
    for start, end, chunks in found:
        end -= text[end - 1] in _BLANKS
        lines = text[start:end].split("\n")
        whole = lines[text[start - 1:start] not in ("", "\n"):len(lines) - (text[end:end + 1] not in ("", "\n"))]
        if end - start >= min_size or sum(bool(line.strip()) for line in whole) > 1:
            # One of two equal blanks around the passage goes with it.
            end += end < len(text) and text[start - 1:start] in ("", text[end])
            passages.append((start, end, chunks))
    return passages


def remove_repeated_chunks(docs: DataFrame, window: int = 2, min_size: int = 60) -> DataFrame:
    """``docs`` without the passages that an earlier document (by id, then place)
    holds, and with ``n_removed``, the number of chunks taken out.

    Rows and other columns stay as they are.  Texts that are null, empty or of
    a few words don't change; rows that repeat an id and text are one document;
    texts without an id come before all others.
    """
    again = repeated_chunks(docs, window)
    runs = materialize(copied_runs(again), "line-runs")
    discard(again)
    text = ["doc_id", "text_key"]
    keyed = docs.drop("n_removed").withColumn("_key", F.hash("text"))

    def held(marks: DataFrame) -> DataFrame:
        # Both uses are the same left join of all columns, so that Spark can shuffle the texts once for both.
        marks = marks.withColumnsRenamed({"doc_id": "_id", "text_key": "_text_key"})
        return keyed.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")), "left").drop("_id", "_text_key")

    spans = (runs.select(F.col("first_id").alias("doc_id"), F.col("first_key").alias("text_key"), "_span")
             .groupBy(*text).agg(F.collect_set("_span").alias("_spans")))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_part")
    # Rows that repeat an id and text give each body again: one of them counts.
    bodies = (held(spans).where("_spans is not null").mapInArrow(_first_bodies, "key long, parts int, left string, body string, right string")
              .select("key", part, "left", "body", "right").dropDuplicates(["key", "_part"]))
    copies = runs.select(*text, "start", "end", "chunks", F.col("_span.key").alias("key"),
                         F.pmod(F.xxhash64(*text, "start"), F.col("_span.parts")).cast("int").alias("_part"))
    matched = (copies.join(bodies, ["key", "_part"]).groupBy(*text)
               .agg(F.collect_list(F.struct("start", "end", "chunks", "left", "body", "right")).alias("_copies")))

    @F.arrow_udf("array<struct<start:int,end:int,chunks:int>>")
    def passages(texts: pa.Array, copies: pa.Array) -> pa.Array:
        found = []
        for first in range(0, len(texts), 256):
            some, theirs = texts.slice(first, 256), copies.slice(first, 256)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(theirs), 0).to_numpy(zero_copy_only=False)).tolist()
            rows = list(map(Copy._make, zip(*(column.to_pylist() for column in theirs.flatten().flatten()))))
            found += [shared_passages(raw.decode("utf-8", "replace"), rows[a:b], min_size) if b > a else []
                      for raw, a, b in zip(some.cast(pa.binary()).to_pylist(), [0, *ends], ends)]
        columns = zip(*(passage for own in found for passage in own))
        parts = [pa.array(column, pa.int32()) for column in columns] or [pa.array([], pa.int32())] * 3
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, names=["start", "end", "chunks"]))

    cut = held(matched).withColumn("_cut", passages(F.when(F.col("_copies").isNotNull(), F.col("text")), "_copies"))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), F.col("_cut.end")), F.concat(F.col("_cut.start"), F.array(F.length("text"))),
                      lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    changed = F.rtrim(F.array_join(kept, ""), F.lit("\n"))
    n_removed = F.coalesce(F.aggregate("_cut", F.lit(0), lambda total, passage: total + passage["chunks"]), F.lit(0))
    return cut.select(*(F.when(n_removed > 0, changed).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
                        for c in docs.columns if c != "n_removed"), n_removed.alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    return remove_repeated_chunks(documents(spark, data_dir).select("doc_id", "text"))
