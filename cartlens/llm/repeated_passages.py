"""Removal of byte strings that an earlier document holds as well, however they
stand in the text.

The work is done on suffix arrays.  The sorted suffixes of a set of texts, with the
lengths that neighbours share, form a tree of intervals: all suffixes of an interval
start alike.  One scan with a stack lists the intervals.  An interval whose suffixes
follow different bytes can't be extended to the left, so it is a maximal repeat, and
the interval names all of its occurrences, not just neighbours.

No task holds all texts.  Every window of ``least`` bytes is dealt out by the smallest
hash among its 16-byte grams, so equal windows meet in one bucket, wherever they come
from.  Neighbouring windows mostly have the same gram and travel as one context.  Three
steps keep what travels small:

* Texts form blocks.  Each block asks which of its grams other documents hold too;
  contexts around the rest stay where they are.
* Of equal contexts in a block only those of the earliest document travel.  The others
  are repeats already.
* A gram that very many documents hold is split further, by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents

_GRAM = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20
_FIRST = -(1 << 63)  # the place of a document without an id
#: Documents with one gram, from which on its windows are dealt out one by one.
_COMMON = 50_000


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _hashes(padded: bytes, n: int, width: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``width`` bytes, 8 or more, from each of the first ``n`` places on, or
    from those ``at`` only."""
    views = [np.ndarray((n,), "<u8", padded, offset, (1,)) for offset in [*range(0, width - 8, 8), width - 8]]
    found = np.zeros(n if at is None else len(at), np.uint64)
    for start in range(0, len(found), 1 << 14):  # parts that stay in the processor's cache
        part = slice(start, start + (1 << 14))
        own, places = found[part], part if at is None else at[part]
        for view in views:
            own ^= view[places]
            own *= _MIX
            own ^= own >> np.uint64(29)
    return found


def contexts(texts: list[bytes], least: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined ``texts``, and for each context its text, start in the joined
    texts, number of windows and gram.  Each window of ``least`` bytes within a text is
    in one context, and equal windows have equal grams."""
    joined = b"".join(texts)
    n, padded = len(joined), joined + bytes(least + 8)
    ends = np.cumsum([len(t) for t in texts])
    inside = np.ones(n, bool)
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        inside[max(start, end - least + 1):end] = False
    grams, size, span = _hashes(padded, n, _GRAM), 1, least - _GRAM + 1
    while size < span:  # the minimum of `size` grams becomes that of up to twice as many
        step = min(size, span - size)
        grams[:-step] = np.minimum(grams[:-step], grams[step:])
        size += step
    starts = np.flatnonzero((grams[1:] != grams[:-1]) | (inside[1:] != inside[:-1])) + 1
    starts = np.concatenate(([0], starts))[:n]
    sizes = np.diff(starts, append=n)
    # Two windows cover a context of up to `least` windows, so their hashes tell it.
    parts = -(-sizes // least)
    starts = np.repeat(starts, parts) + least * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    sizes = np.minimum(np.diff(starts, append=n), least)
    kept = inside[starts] if n else np.zeros(0, bool)
    starts, sizes = starts[kept], sizes[kept]
    smallest = grams[starts] * _MIX  # the smallest hashes aren't spread evenly; these are
    return padded, np.searchsorted(ends, starts, side="right"), starts, sizes, smallest ^ smallest >> np.uint64(32)


def repeat_intervals(shared: np.ndarray, before: np.ndarray, least: int) -> np.ndarray:
    """``(length, first, last)`` of every maximal repeat among sorted suffixes.

    ``shared[i]`` is the length that suffixes i and i + 1 share, and ``before`` holds
    what stands before each.  Suffixes first to last are all the occurrences.
    """
    found, stack = [], []  # of the open intervals: length, first suffix, what stands before all (None: various)
    codes = before.tolist()
    for i, length in enumerate([*shared.tolist(), 0][:len(codes)]):
        first, left = i, codes[i]
        while stack and stack[-1][0] > length:
            own, first, same = stack.pop()
            same = same if same == left else None
            if same is None and own >= least:
                found.append((own, first, i))
            left = same
        if stack and stack[-1][0] == length:
            if stack[-1][2] != left:
                stack[-1][2] = None
        elif length:
            stack.append([length, first, left])
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(padded: bytes, at: np.ndarray, room: np.ndarray, before: np.ndarray,
                    least: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes that start ``at`` these places and take ``room`` bytes,
    and the maximal repeats among them as ``repeat_intervals`` gives them."""
    if len(at) < 2:
        return np.arange(len(at)), np.zeros((0, 3), np.int64)
    width = int(room.max())
    letters = np.ndarray((len(padded), width), np.uint8, padded + bytes(width), strides=(1, 1))[at]
    letters[np.arange(width) >= room[:, None]] = 0
    # Of suffixes alike but for bytes of value 0 at their end, the shorter comes first.
    order = np.argsort(room, kind="stable")
    order = order[np.argsort(letters[order].view(f"S{width}").ravel(), kind="stable")]
    letters, room = letters[order], room[order]
    differ = letters[1:] != letters[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, repeat_intervals(np.minimum(shared, np.minimum(room[1:], room[:-1])), before[order], least)


def earlier_copies(bodies: bytes, sizes: np.ndarray, place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which context, from where and how many bytes of it, an earlier document holds.

    ``bodies`` joins contexts of ``sizes`` windows; ``place`` orders their documents.
    Only windows that several documents hold, after different bytes, can start a maximal
    repeat, so only their suffixes are sorted.
    """
    lengths = sizes + (least - 1)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = _ranges(starts, sizes)
    padded = bodies + bytes(least + 8)
    window = _hashes(padded, len(bodies), least, at)
    # What stands before a context is unknown, so it counts as different from all else.
    before = np.where(at == starts[owner], 256 + owner, np.frombuffer(padded, np.uint8)[at - 1])
    order = np.argsort(window, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], np.diff(window[order]) != 0))) if len(order) else order
    several = np.zeros(len(heads), bool)
    if len(heads):
        spread = lambda values: np.maximum.reduceat(values, heads) != np.minimum.reduceat(values, heads)
        several = spread(place[owner[order]]) & spread(before[order])
    chosen = order[np.repeat(several, np.diff(heads, append=len(order)))]
    at, owner, before = at[chosen], owner[chosen], before[chosen]
    order, repeats = maximal_repeats(padded, at, starts[owner] + lengths[owner] - at, before, least)
    length, first, last = repeats.T
    n = last - first + 1
    occurrence = order[_ranges(first, n)]
    longest = np.zeros(len(at), np.int64)  # of the repeats from each suffix on that an earlier document holds
    if len(n):
        earliest = np.minimum.reduceat(place[owner[occurrence]], np.cumsum(n) - n)
        np.maximum.at(longest, occurrence, np.where(place[owner[occurrence]] > np.repeat(earliest, n), np.repeat(length, n), 0))
    held = np.flatnonzero(longest)
    start, end = united(at[held], at[held] + longest[held], starts)
    context = np.searchsorted(starts, start, side="right") - 1
    return context, start - starts[context], end - start


def united(start: np.ndarray, end: np.ndarray, borders: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The spans as few spans that neither overlap nor touch, unless at one of the ``borders``."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > end[:-1]))[:len(start)]
    if borders is not None and len(start):
        of = np.searchsorted(borders, start, side="right")
        new[1:] |= of[1:] != of[:-1]
    heads = np.flatnonzero(new)
    return start[heads], end[np.append(heads[1:], len(start))[:len(heads)] - 1]


def joined_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Packed rows, starts and ends, with the spans of each row united."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order].astype(np.int64), end[order].astype(np.int64)
    rank = np.cumsum(np.concatenate(([0], row[1:] != row[:-1]))[:len(row)]) << 32  # rows apart, so that only spans of one are joined
    start, end = united(rank + start, rank + end)
    heads = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1]))[:len(row)])
    return row[heads][start >> 32].tobytes(), *((place & 0xFFFFFFFF).astype(np.int32).tobytes() for place in (start, end))


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pieces(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Row keys, places and texts of a block, about a megabyte at a time."""
    texts = block.column("text").cast(pa.large_binary()).to_pylist()
    keys, places = (block.column(c).to_numpy() for c in ("row", "place"))
    part = np.cumsum([len(t) for t in texts]) // _PIECE
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
        yield keys[rows], places[rows], [texts[i] for i in rows]


def _dealt(buckets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order by bucket, and ``(bucket, start, end)`` of each run in it."""
    order = np.argsort(buckets, kind="stable")
    found, heads = np.unique(buckets[order], return_index=True)
    return order, list(zip(found.tolist(), heads.tolist(), [*heads[1:].tolist(), len(order)]))


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(column, field.type) for field, column in zip(schema, list(zip(*rows)) or [()] * len(schema))], schema=schema)


def repeated_spans(texts: DataFrame, n_buckets: int, least: int) -> DataFrame:
    """``(block, row, start, end)``: packed spans of the rows of each block that a
    document with a smaller place holds too.  ``texts`` is ``(block, row, place, text)``."""
    ask = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("holders", pa.binary())])
    answer = pa.schema([("block", pa.int64()), ("shared", pa.binary()), ("common", pa.binary())])
    travel = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in ("body", "size", "place", "at", "row", "start", "end"))])
    spans = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("row", "start", "end"))])
    bucket_of = lambda hashes: (hashes >> np.uint64(8)) % np.uint64(n_buckets)

    def held_grams(block: pa.Table) -> pa.Table:
        grams, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, place, own in _pieces(block):
            _, text, _, _, gram = contexts(own, least)
            grams.append(gram)
            places.append(place[text])
        grams, places = np.concatenate(grams), np.concatenate(places)
        order = np.lexsort((places, grams))
        grams, places = grams[order], places[order]
        new = np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)]
        heads = np.flatnonzero(new)
        holders = np.add.reduceat(new | np.concatenate(([True], places[1:] != places[:-1]))[:len(new)], heads, dtype=np.int64) if len(heads) else heads
        grams, holders = grams[heads], np.minimum(holders, 65535).astype(np.uint16)
        order, runs = _dealt(bucket_of(grams))
        grams, holders, number = grams[order], holders[order], block.column("block")[0].as_py()
        return _table(ask, [(bucket, number, grams[a:b].tobytes(), holders[a:b].tobytes()) for bucket, a, b in runs])

    def shared_grams(bucket: pa.Table) -> pa.Table:
        grams, holders = _numbers(bucket.column("grams"), np.uint64), _numbers(bucket.column("holders"), np.uint16)
        found, which = np.unique(grams, return_inverse=True)
        total = np.bincount(which, holders)[which]
        ends = np.cumsum([len(g) // 8 for g in bucket.column("grams").to_pylist()]).tolist()
        return _table(answer, [(block, grams[a:b][total[a:b] > 1].tobytes(), grams[a:b][total[a:b] > _COMMON].tobytes())
                               for block, a, b in zip(bucket.column("block").to_pylist(), [0, *ends], ends)])

    def shared_contexts(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table(travel, [])
        shared, common = (np.sort(_numbers(answers.column(c), np.uint64)) for c in ("shared", "common"))
        among = lambda values, known: known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)
        number = block.column("block")[0].as_py()
        parts = []
        for row, place, own in _pieces(block):
            padded, text, start, size, gram = contexts(own, least)
            kept = among(gram, shared)
            text, start, size, gram = text[kept], start[kept], size[kept], gram[kept]
            if len(common) and (split := among(gram, common)).any():
                repeats = np.where(split, size, 1)
                single = np.repeat(split, repeats)
                start = _ranges(start, repeats)
                text, gram = np.repeat(text, repeats), np.repeat(gram, repeats)
                size = np.where(single, 1, np.repeat(size, repeats))
                windows = np.ndarray((len(padded) - least + 1, least), np.uint8, padded, strides=(1, 1))[start[single]].tobytes()
                gram[single] = [xxhash.xxh3_64_intdigest(windows[i:i + least]) for i in range(0, len(windows), least)]
            begins = np.cumsum([0, *(len(t) for t in own)])[text]
            body = np.frombuffer(padded, np.uint8)[_ranges(start, size + least - 1)]
            parts.append((body, size, row[text], place[text], start - begins, gram))
        body, size, row, place, start, gram = (np.concatenate(column) for column in zip(*parts))
        lengths = size + least - 1
        begins = np.cumsum(lengths) - lengths
        padded = body.tobytes() + bytes(least + 8)
        first_window, last_window = (_hashes(padded, len(body), least, at) for at in (begins, begins + size - 1))
        name = (first_window * _MIX ^ last_window) * _MIX + size.astype(np.uint64)
        order = np.lexsort((place, name))
        head = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(name[order]) != 0))[:len(order)], np.arange(len(order)), 0))
        later, first = order, order[head]
        again = place[later] > place[first]
        later, first = later[again], first[again]
        # Equal names are no proof, so the bytes are compared as well.
        n = lengths[later]
        same = size[later] == size[first]
        later, first, n = later[same], first[same], n[same]
        differ = body[_ranges(begins[later], n)] != body[_ranges(begins[first], n)]
        equal = ~np.logical_or.reduceat(differ, np.cumsum(n) - n) if len(n) else np.zeros(0, bool)
        settled = later[equal]
        rows = [(-1 - number, number, b"", b"", b"", b"", *joined_spans(row[settled], start[settled], (start + lengths)[settled]))]
        left = np.setdiff1d(np.arange(len(size)), settled, assume_unique=True)
        order, runs = _dealt(bucket_of(gram[left]))
        left = left[order]
        for bucket, a, b in runs:
            i = left[a:b]
            rows.append((bucket, number, pa.compress(body[_ranges(begins[i], lengths[i])].tobytes(), "zstd", asbytes=True), size[i].astype(np.uint16).tobytes(),
                         place[i].tobytes(), start[i].astype(np.int32).tobytes(), row[i].tobytes(), b"", b""))
        return _table(travel, rows)

    def found_spans(bucket: pa.Table) -> pa.Table:
        if bucket.column("bucket")[0].as_py() < 0:
            return bucket.select(spans.names).cast(spans)
        size, place, start, row = (_numbers(bucket.column(c), kind) for c, kind in (("size", np.uint16), ("place", np.int64), ("at", np.int32), ("row", np.int64)))
        whole = [int(np.frombuffer(own, np.uint16).sum(dtype=np.int64)) + len(own) // 2 * (least - 1) for own in bucket.column("size").to_pylist()]
        bodies = b"".join([pa.decompress(own, n, "zstd", asbytes=True) for own, n in zip(bucket.column("body").to_pylist(), whole)])
        context, offset, length = earlier_copies(bodies, size.astype(np.int64), place, least)
        block = np.repeat(bucket.column("block").to_numpy(), [len(r) // 8 for r in bucket.column("row").to_pylist()])[context]
        order, runs = _dealt(block)
        begin = (start[context] + offset)[order]
        end, row = begin + length[order], row[context][order]
        return _table(spans, [(number, *joined_spans(row[a:b], begin[a:b], end[a:b])) for number, a, b in runs])

    schema = lambda fields: ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in fields)
    by_block = texts.groupBy("block")
    answers = by_block.applyInArrow(held_grams, schema(ask)).groupBy("bucket").applyInArrow(shared_grams, schema(answer))
    shared = by_block.cogroup(answers.groupBy("block")).applyInArrow(shared_contexts, schema(travel))
    return shared.groupBy("bucket").applyInArrow(found_spans, schema(spans))


def without_spans(text: bytes, start: np.ndarray, end: np.ndarray) -> bytes:
    kept = zip([0, *end.tolist()], [*start.tolist(), len(text)])
    return b"".join([text[a:b] for a, b in kept])


def remove_repeated_passages(docs: DataFrame, least: int = 50, block_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` for every row of ``docs``: the text's bytes
    without those in a string of ``least`` bytes that also starts in a document with a
    smaller doc_id, and the removed runs as structs of ``start`` and ``end``.

    Strings are compared as UTF-8 and never reach from one document into another.
    ``doc_id`` is a whole number.  A row without one comes before all others; rows that
    share an id take nothing from each other.  Null and empty texts keep nothing; other
    columns are not read.  ``least`` is 24 at least.
    """
    if least < _GRAM + 8:
        raise ValueError("least must be at least 24")
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // block_bytes)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    text = F.coalesce("text", F.lit(""))
    row = F.xxhash64(place, text)
    texts = docs.select(F.pmod(row, F.lit(n)).alias("block"), row.alias("row"), place.alias("place"), F.col("doc_id"), text.alias("text"))

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        rows = _numbers(spans.column("row"), np.int64)
        starts, ends = (_numbers(spans.column(c), np.int32) for c in ("start", "end"))
        order = np.argsort(rows, kind="stable")
        rows, starts, ends = rows[order], starts[order], ends[order]
        keys = block.column("row").to_numpy()
        first, last = np.searchsorted(rows, keys), np.searchsorted(rows, keys, side="right")
        kept, removed = [], []
        for own, a, b in zip(block.column("text").cast(pa.large_binary()).to_pylist(), first.tolist(), last.tolist()):
            start, end = united(starts[a:b], ends[a:b]) if b > a else (starts[:0], ends[:0])
            kept.append(without_spans(own, start, end) if b > a else own)
            removed.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
        return pa.table({"doc_id": block.column("doc_id"), "n_bytes": pa.array([len(k) + sum(s["end"] - s["start"] for s in r) for k, r in zip(kept, removed)], pa.int64()),
                         "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    spans = repeated_spans(texts, n, least)
    return (texts.groupBy("block").cogroup(spans.groupBy("block"))
            .applyInArrow(cut, f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start:int,end:int>>"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take from every document the strings of 50 bytes or more that an earlier document
    holds, and report how much is left."""
    found = remove_repeated_passages(documents(spark, data_dir))
    n_removed = F.aggregate("removed", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
