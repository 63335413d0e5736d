"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few of their 64 bits are found with the generalised
pigeonhole principle: the bits are split into parts, each part i gets a threshold
t_i, and the t_i add up to distance - parts + 1.  Two fingerprints within the
distance then agree, in at least one part, up to that part's threshold.  Bits that
go together share a part, and dynamic programming gives each part the threshold
that keeps the expected number of probes and candidates low.  Every candidate is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts, words
from cartlens.operators.graph import linked_components
from cartlens.session import materialize

BITS = 64
#: Cost of one shuffled probe, and of one compared candidate, in the same unit.
_PROBE, _CANDIDATE = 1.0, 0.05
_MOST_PROBES = 1000


def fingerprint(raw: bytes, width: int = 4) -> int:
    """SimHash over all shingles of ``width`` words: a bit is set if more than
    half of the shingles' hashes have it.  A shorter text is one shingle; a
    text without words has fingerprint 0."""
    own = words(raw.lower())  # bytes.lower changes A-Z only
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(width, len(own)) - 1:]
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts, ends)])
    set_bits = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(digests), 8 << 16):  # 65,536 shingles at a time
        set_bits += np.unpackbits(np.frombuffer(digests[part:part + (8 << 16)], dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the 64 bits as a signed long."""
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([_signed(fingerprint(raw, width)) for raw in raw_texts(batch, "text")], pa.int64())],
                names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hash_texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j, as a 64 x 64 table."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for part in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += np.rint(bits.T @ bits).astype(np.int64)
        if both.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(both.ravel())], names=["cell", "n"])

    table = np.zeros(BITS * BITS, dtype=np.int64)
    for cell, n in distinct.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        table[cell] = n
    return table.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal size, each grown from one
    bit by the bits that correlate most with those already in it."""
    share = both / max(n, 1)
    ones = share.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, found = list(range(BITS)), []
    for k in range(parts):
        part = [max(left, key=lambda b: (related[b, left].sum(), -b))]
        left.remove(part[0])
        while len(part) < (BITS + parts - 1 - k) // parts:
            nearest = max(left, key=lambda b: (related[b, part].sum(), -b))
            part.append(nearest)
            left.remove(nearest)
        found.append(sorted(part))
    return found


def allocate(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, at the lowest expected cost.

    The expected candidates of a part follow from how often two fingerprints
    agree in each of its bits.  A part with threshold -1 is not probed.
    """
    ones = both.diagonal() / max(n, 1)
    agree = ones ** 2 + (1 - ones) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (inf, [])
    for parts in range(1, distance + 2):
        groups = correlated_parts(n, both, parts)
        target = distance - parts + 1
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            chance = np.array([1.0])  # of 0, 1, ... differing bits in this part
            for bit in group:
                chance = np.convolve(chance, [agree[bit], 1 - agree[bit]])
            longer: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    probes = sum(comb(len(group), k) for k in range(t + 1))
                    if probes > _MOST_PROBES:
                        break
                    more = cost + (t >= 0) * _PROBE * n * (probes + 1) + _CANDIDATE * n * n / 2 * chance[:t + 1].sum()
                    if more < longer.get(total + t, (inf,))[0]:
                        longer[total + t] = (more, [*chosen, t])
            plans = longer
        if target in plans and plans[target][0] < best[0]:
            best = (plans[target][0], [(g, t) for g, t in zip(groups, plans[target][1]) if t >= 0])
    return best[1]


def _mask(bits: Iterable[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _near_keys(key: F.Column, part: int):
    return lambda flipped: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flipped).alias("key"))


def close_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)``: the ``node`` of each two different fingerprints that
    differ in at most ``distance`` bits, once.  ``distinct`` has a row for each
    fingerprint."""
    both = bit_counts(distinct)
    plan = allocate(distinct.count(), both, distance)
    fingerprint = F.col("fingerprint")
    homes, probes = [], []
    for i, (bits, t) in enumerate(plan):
        own = fingerprint.bitwiseAND(F.lit(_mask(bits)))
        homes.append(F.struct(F.lit(i).alias("part"), own.alias("key")))
        flips = F.array(*(F.lit(_mask(changed)) for k in range(t + 1) for changed in combinations(bits, k)))
        probes.append(F.transform(flips, _near_keys(own, i)))
    a = distinct.select(F.col("node").alias("a_node"), fingerprint.alias("a_bits"), F.explode(F.flatten(F.array(*probes))).alias("a"))
    b = distinct.select(F.col("node").alias("b_node"), fingerprint.alias("b_bits"), F.explode(F.array(*homes)).alias("b"))
    differ = F.col("a_bits").bitwiseXOR(F.col("b_bits"))
    # A pair that meets in several parts is reported in the first of them.
    met_before = F.lit(False)
    for i, (bits, t) in enumerate(plan[:-1]):
        met_before = met_before | ((F.col("a.part") > i) & (F.bit_count(differ.bitwiseAND(F.lit(_mask(bits)))) <= t))
    return (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key")) & (F.col("a_bits") < F.col("b_bits"))
                   & (F.bit_count(differ) <= distance) & ~met_before)
            .select(F.col("a_node").alias("src"), F.col("b_node").alias("dst")))


def near_duplicate_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits.  Documents whose fingerprints differ in at
    most ``distance`` bits are linked, and ``component_id`` is the smallest
    doc_id that links lead to.  Equal fingerprints are one node, so copies cost
    one comparison however many there are.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other; a null doc_id takes part but
    never names a group that has another id.
    """
    marked = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints-distinct")
    links = close_pairs(distinct.select("fingerprint", F.col("fingerprint").alias("node")), distance)
    # Fingerprints are the nodes, so rows without an id link others, and texts that share one stay apart.
    groups = linked_components(links).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(members.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-copies among all documents: 4-word shingles, at most 4 of 64
    bits apart."""
    return near_duplicate_groups(documents(spark, data_dir))
