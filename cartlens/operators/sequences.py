"""What customers buy one order after another: frequent sequences of item sets.

Sets that enough customers buy in one order are found first, and each customer's orders
that hold them are written once, as numbers.  Sequences are then grown by one such set
at a time and counted where the histories lie: only the counts are shuffled.  For every
customer who follows a sequence, only the earliest order that completes it matters, as
what comes after that order is all that can extend it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.mining import candidate_itemsets
from cartlens.operators.pairs import item_pairs
from cartlens.session import materialize

# Counting travels with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLACES = 1 << 32  # a held set is one number: the set's number times this, plus the order's place in the history


def _held(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """``baskets`` joined with each of the ``sets`` (itemsets) that it holds, by the set's first item."""
    starts = baskets.withColumn("_first", F.explode("items"))
    return starts.join(sets.withColumn("_first", F.element_at("itemsets", 1)), "_first").where(F.size(F.array_except("itemsets", "items")) == 0).drop("_first")


def _followed(rows: DataFrame, key: str, least: float) -> DataFrame:
    """``(key, customers)`` of the keys that at least ``least`` users have; rows are distinct."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)


def sets_by_customers(baskets: DataFrame, least: float) -> DataFrame:
    """``(itemsets)``: the item sets that at least ``least`` users hold in one of their ``(user_id, items)``."""
    baskets = materialize(baskets.select("user_id", "items").distinct(), "customer-baskets")
    # Dealt out by user, rows stay where they are when a user's sets are made distinct.
    baskets = baskets.repartition("user_id")
    group = F.lit(0).alias("g")
    k, found = 1, []
    while True:
        if k == 1:
            counted = baskets.select("user_id", F.explode(F.transform("items", lambda x: F.array(x))).alias("itemsets"))
        elif k == 2:
            counted = baskets.select("user_id", F.inline(item_pairs(F.col("items")))).select("user_id", F.array("item_a", "item_b").alias("itemsets"))
        else:
            candidates = candidate_itemsets(found[-1].select(group, "itemsets"), ["g"], k).select(F.col("cand").alias("itemsets"))
            counted = _held(baskets.where(F.size("items") >= k), materialize(candidates, "customer-candidates")).select("user_id", "itemsets")
        level = materialize(_followed(counted.distinct(), "itemsets", least).select("itemsets"), "customer-itemsets")
        if level.isEmpty():
            break
        found.append(level)
        k += 1
    everything = baskets.select("items").where("false").toDF("itemsets")
    for level in found:
        everything = everything.unionByName(level)
    return everything


def completed(held: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which sequences of the last of ``steps`` a history follows.  Each step is ``(before, set)``: the
    sequence of the step before that is extended, and the set that extends it.  ``held`` is sorted."""
    ends = np.zeros(1, dtype=np.int64)
    for before, last in steps:
        start = last * _PLACES
        at = held[np.minimum(np.searchsorted(held, start + ends[before], side="right"), len(held) - 1)] - start
        # What isn't found ends at the last place, after which nothing comes.
        ends = np.where((at > ends[before]) & (at < _PLACES), at, _PLACES - 1)
    return ends < _PLACES - 1


def count_followers(histories: DataFrame, steps: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """``(sequence, customers)`` for the sequences of the last of ``steps`` that anyone follows."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers = np.zeros(len(steps[-1][0]), dtype=np.int64)
        for batch in batches:
            column = batch.column("held")
            values, cuts = column.values.to_numpy(), column.offsets.to_numpy()
            for start, end in zip(cuts, cuts[1:]):
                customers += completed(values[start:end], steps)
        some = np.flatnonzero(customers)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(customers[some])], names=["sequence", "customers"])

    counts = histories.select("held").mapInArrow(count, "sequence long, customers long")
    return [tuple(row) for row in counts.groupBy("sequence").agg(F.sum("customers")).collect()]


def frequent_sequences(orders: DataFrame, min_support: float) -> DataFrame:
    """``(sequence, customers, support)``: every sequence of item sets that at least the share
    ``min_support`` of the users follow, of any length.

    ``orders`` is ``(user_id, order_timestamp, order_id, items)`` without nulls.  A user follows a
    sequence when different orders of theirs, in its order, hold its sets.  A history takes
    eight bytes for each frequent set in each order.  Only sequences and their counts
    reach Spark's driver.
    """
    spark = orders.sparkSession
    orders = materialize(orders.select("user_id", F.struct("order_timestamp", "order_id").alias("at"), "items"), "customer-orders")
    n = orders.agg(F.count_distinct("user_id")).first()[0]
    least = min_support * n * (1 - 1e-12)  # a share that is met exactly isn't lost to rounding
    found = sets_by_customers(orders, least)
    item_sets = sorted(list(row[0]) for row in found.collect())
    kind = found.schema["itemsets"].dataType.simpleString()
    numbered = spark.createDataFrame(list(enumerate(item_sets)), f"set long, itemsets {kind}")
    placed = orders.withColumn("place", F.dense_rank().over(Window.partitionBy("user_id").orderBy("at")))
    held = _held(placed, F.broadcast(numbered)).select("user_id", (F.col("set") * _PLACES + F.col("place")).alias("held"))
    histories = materialize(held.groupBy("user_id").agg(F.array_sort(F.collect_set("held")).alias("held")), "customer-histories")

    steps, rows = [], []
    grown = [(0, (s,)) for s in range(len(item_sets))]
    while grown:
        candidates = (np.array([before for before, _ in grown]), np.array([sequence[-1] for _, sequence in grown]))
        counts = sorted((i, customers) for i, customers in count_followers(histories, [*steps, candidates]) if customers >= least)
        kept = [i for i, _ in counts]
        steps.append(tuple(part[kept] for part in candidates))
        level = {grown[i][1]: place for place, i in enumerate(kept)}
        rows += [([item_sets[s] for s in grown[i][1]], customers, customers / n) for i, customers in counts]
        # Without its first set, a frequent sequence is frequent as well.
        endings = defaultdict(list)
        for sequence in level:
            endings[sequence[:-1]].append(sequence[-1])
        grown = [(place, (*sequence, s)) for sequence, place in level.items() for s in endings[sequence[1:]]]
    return spark.createDataFrame(rows, f"sequence array<{kind}>, customers long, support double")
