"""Synthetic baskets: rows grouped into pseudo-baskets of a fixed size inside
behavioural segments (price tier, recency bucket, reorder flag).

Segment k with n rows uses up ``n div size + 1`` basket ids starting at the sum
of the earlier segments' counts; its rows take a seeded pseudo-random order and
the i-th row gets ``offset + i div size``.

There are at most 3 x 4 x 2 = 24 segments, so a window per segment would run
on 24 tasks.  Instead each segment is split into ``spread`` hash sub-ranges:
rows are numbered inside (segment, sub-range) and shifted by the row count of
the earlier sub-ranges, which gives the same positions with ``24 x spread``
parallel tasks.  The seeded order is (sub-range, hash, row key), so the result
depends only on the seed and the rows, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.features import PRICE_TIERS, RECENCY_BUCKETS, add_segments

SEGMENT_COLS = ["price_tier", "recency_bucket", "is_reorder"]


def segment_index() -> F.Column:
    """Position of a segment in the fixed order: tier, then bucket, then reorder flag (false first)."""
    tier = F.array_position(F.array(*[F.lit(x) for x in PRICE_TIERS]), F.col("price_tier")) - 1
    bucket = F.array_position(F.array(*[F.lit(x) for x in RECENCY_BUCKETS]), F.col("recency_bucket")) - 1
    return (tier * len(RECENCY_BUCKETS) + bucket) * 2 + F.col("is_reorder").cast("int")


def segment_sizes(segmented: DataFrame, basket_size: int = 5) -> DataFrame:
    """One row per non-empty segment: rows, basket ids used, first basket id.

    The table has at most 24 rows, so the running sum runs in one small task.
    """
    complete = segmented.where(F.col("price_tier").isNotNull() & F.col("recency_bucket").isNotNull()
                               & F.col("is_reorder").isNotNull())
    sizes = (complete.groupBy(*SEGMENT_COLS).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("_seg", segment_index())
             .withColumn("baskets", F.floor(F.col("rows") / basket_size).cast("long") + 1))
    running = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("first_basket_id",
                             F.coalesce(F.sum("baskets").over(running), F.lit(0)).cast("long"))
            .orderBy("_seg").drop("_seg"))


def assign_synthetic_baskets(segmented: DataFrame, basket_size: int = 5, seed: int = 42,
                             row_key: Sequence[str] = ("line_id", "ingested_at"),
                             spread: int = 256) -> DataFrame:
    """Add ``basket_id``; rows with a null segment value get null."""
    keys = [F.col(c) for c in row_key]
    rows = segmented.withColumn("_h", F.xxhash64(F.lit(seed), *keys))
    complete = (F.col("price_tier").isNotNull() & F.col("recency_bucket").isNotNull()
                & F.col("is_reorder").isNotNull())
    rows = rows.withColumn("_seg", F.when(complete, segment_index())).withColumn(
        "_sub", F.pmod(F.col("_h"), F.lit(spread)))
    # Row counts per (segment, sub-range): at most 24 x spread rows.
    sub_counts = (rows.where(F.col("_seg").isNotNull()).groupBy("_seg", "_sub")
                  .agg(F.count(F.lit(1)).alias("_n")))
    seg_n = Window.partitionBy("_seg")
    before_sub = Window.partitionBy("_seg").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    seg_offsets = (sub_counts
                   .withColumn("_seg_rows", F.sum("_n").over(seg_n))
                   .withColumn("_sub_start", F.coalesce(F.sum("_n").over(before_sub), F.lit(0))))
    seg_table = seg_offsets.select("_seg", "_seg_rows").distinct()
    before_seg = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    seg_first = seg_table.withColumn(
        "_first", F.coalesce(F.sum(F.floor(F.col("_seg_rows") / basket_size) + 1).over(before_seg), F.lit(0)))
    offsets = seg_offsets.join(seg_first.select("_seg", "_first"), "_seg").select(
        "_seg", "_sub", "_sub_start", "_first")
    # Bounded by construction (24 segments x spread sub-ranges), so broadcast.
    placed = rows.join(F.broadcast(offsets), ["_seg", "_sub"], "left")
    within = Window.partitionBy("_seg", "_sub").orderBy("_h", *keys)
    numbered = placed.withColumn(
        "_pos", F.when(F.col("_seg").isNotNull(), F.row_number().over(within) - 1 + F.col("_sub_start")))
    out = numbered.withColumn(
        "basket_id", (F.col("_first") + F.floor(F.col("_pos") / basket_size)).cast("long"))
    return out.drop("_h", "_seg", "_sub", "_sub_start", "_first", "_pos")


def synthetic_baskets(lines: DataFrame, basket_size: int = 5, seed: int = 42) -> DataFrame:
    """Segment rows by exact tiers and buckets and assign synthetic basket ids."""
    return assign_synthetic_baskets(add_segments(lines), basket_size, seed)
