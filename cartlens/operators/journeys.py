"""How customers get to a purchase: the click before it, and visits that ran at the
same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.timecols import ntz_micros
from cartlens.operators.baskets import sessions

_MINUTE = 60_000_000


def latest_earlier(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event: Column, event_time: str,
                   bucket_days: int = 7) -> DataFrame:
    """``rows`` with ``event``, the greatest struct of the events that share all ``keys`` and
    come before the row; null where there is none.

    ``event`` is a struct that starts with its time, so the greatest one is the latest.
    Rows and events are sorted together within (keys, week) windows.  A small row for each
    week carries the latest event of the weeks before, so a key with a large share
    of all rows is spread over its weeks.  Rows with a null key or time keep a null event.
    """
    whole = [*keys, row_time]
    known = F.lit(True)
    for c in whole:
        known = known & F.col(c).isNotNull()
    at = ntz_micros(F.col(row_time))
    # An event at the row's own time is not earlier, so rows come first among equal times.
    left = rows.where(known).select(*keys, at.alias("_t"), F.lit(0).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    right = events.select(*keys, ntz_micros(F.col(event_time)).alias("_t"), F.lit(1).alias("_kind"), event.alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn("_week", F.floor(F.col("_t") / (bucket_days * 1440 * _MINUTE)))
    week = [*keys, "_week"]
    carried = (both.groupBy(*week).agg(F.max("_event").alias("_latest"))
               .withColumn("_carried", F.max("_latest").over(Window.partitionBy(*keys).orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)))
               .select(*week, "_carried"))
    so_far = Window.partitionBy(*week).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("_within", F.max("_event").over(so_far)).where("_kind = 0").join(carried, week)
             .select("_row.*", F.coalesce("_within", "_carried").alias("event")))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)


def device_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(device_id, start, end, product_id)``: every visit with each product it touched.
    The same ``event_id`` counts once, and a longer gap than ``gap_minutes`` starts a visit."""
    clicks = events.select("event_id", "device_id", "event_time", "product_id").dropDuplicates(["event_id"])
    numbered = sessions(clicks, "device_id", "event_time", gap_minutes, order_key=["event_id"])
    ends = numbered.groupBy("device_id", "session_start").agg(F.max("event_time").alias("end"))
    touched = numbered.where("product_id is not null").select("device_id", "session_start", "product_id").distinct()
    return touched.join(ends, ["device_id", "session_start"]).withColumnRenamed("session_start", "start")


def overlapping_visits(visits: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Pairs of visits of different devices that share a moment and a product.

    Visits meet on (product, quarter of an hour) for each quarter that they cover.  A pair
    counts only in the quarter in which its overlap starts, so it comes once for each
    shared product however long both visits last.
    """
    slot = lambda c: F.floor(ntz_micros(F.col(c)) / (bucket_minutes * _MINUTE))
    spread = visits.select("*", F.explode(F.sequence(slot("start"), slot("end"))).alias("_slot"))
    side = lambda s: spread.select("product_id", "_slot", *(F.col(c).alias(f"{n}_{s}") for c, n in (("device_id", "device"), ("start", "start"), ("end", "end"))))
    pairs = (side("a").join(side("b"), ["product_id", "_slot"])
             .where("device_a < device_b and start_a <= end_b and start_b <= end_a")
             .withColumns({"overlap_start": F.greatest("start_a", "start_b"), "overlap_end": F.least("end_a", "end_b")})
             .where(F.col("_slot") == slot("overlap_start")))
    return (pairs.groupBy("device_a", "start_a", "device_b", "start_b", "overlap_start", "overlap_end")
            .agg(F.array_sort(F.collect_set("product_id")).alias("shared_products")))
