"""Basket construction: order baskets, basket matrices, sessions and
synthetic baskets inside behavioural segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.timecols import ntz_micros

LEVELS = ("product_category", "product_name")
_LEVEL_ALIASES = {"category": "product_category", "product_name": "product_name",
                  "product_category": "product_category"}


def item_column(level: str) -> str:
    """Map a basket level ('category' or 'product_name') to its column."""
    try:
        return _LEVEL_ALIASES[level]
    except KeyError:
        raise ValueError(f"level must be 'category' or 'product_name', got {level!r}") from None


def basket_items(lines: DataFrame, keys: str | Sequence[str] = "order_id",
                 item: str = "product_category", quantity: str = "quantity") -> DataFrame:
    """Baskets as ``(keys..., items)``.

    Rows with a null key or item are dropped.  An item is in a basket when its
    summed quantity over the basket's rows is positive, so returns cancel
    purchases; a basket whose items all net to zero or less stays with an empty
    array and still counts.  Items are sorted by code point.

    Two aggregations: the first, on (basket, item), combines map-side, so a hot
    basket or item shrinks to one row per pair before any shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = lines.where(F.col(item).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    per_item = kept.groupBy(*keys, item).agg(F.sum(quantity).alias("_net"))
    return per_item.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_net") > 0, F.col(item)))).alias("items"))


def dated_baskets(lines: DataFrame) -> DataFrame:
    """Order baskets with the order's time and user, each the greatest that any
    of its lines names; null where none does."""
    facts = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.max("order_timestamp").alias("order_timestamp"), F.max("user_id").alias("user_id")))
    return basket_items(lines).join(facts, "order_id")


def item_labels(baskets: DataFrame) -> DataFrame:
    """One row with ``labels``: every item held by some basket, in code-point order."""
    items = baskets.select(F.explode("items").alias("item")).distinct()
    return items.agg(F.array_sort(F.collect_list("item")).alias("labels"))


def basket_matrix_long(baskets: DataFrame, labels: DataFrame, key: str = "order_id") -> DataFrame:
    """Long form of the 0/1 basket-by-item matrix: ``(key, item, present)``.

    ``labels`` is the one row of ``item_labels``.  It joins every basket, which
    then expands locally; the labels never pass through Spark's driver.
    """
    cells = F.transform("labels", lambda x: F.struct(
        x.alias("item"), F.array_contains(F.col("items"), x).cast("int").alias("present")))
    return baskets.crossJoin(labels).select(key, F.inline(cells))


def sessions(events: DataFrame, entity: str, ts: str, gap_minutes: int, order_key: Sequence[str] = (),
             bucket_minutes: int = 60) -> DataFrame:
    """Number the sessions of each entity: a row starts a new session when it
    comes more than ``gap_minutes`` after the entity's previous row.

    Adds ``session_start`` (the first timestamp of the session).  Rows are
    ordered within (entity, time bucket) windows, so an entity with a large
    share of all rows spreads over its active buckets instead of one task.
    Two small per-bucket summaries carry what a bucket needs from the earlier
    ones: the time of the entity's previous row and the start of the session
    still open.  The rows are shuffled once, on (entity, bucket); the
    summaries join back on the same keys.  A row with a null time is a
    session of its own.
    """
    keys = [entity, "_bucket"]
    t = ntz_micros(F.col(ts))
    rows = events.withColumns({"_t": t, "_bucket": F.floor(t / F.lit(bucket_minutes * 60_000_000))})
    in_bucket = Window.partitionBy(*keys).orderBy(F.col("_t"), *[F.col(c) for c in order_key])
    over_buckets = Window.partitionBy(entity).orderBy("_bucket")

    last_seen = (rows.where(F.col("_t").isNotNull()).groupBy(*keys).agg(F.max("_t").alias("_bmax"))
                 .withColumn("_before", F.lag("_bmax").over(over_buckets)).select(*keys, "_before"))
    prev = F.coalesce(F.lag("_t").over(in_bucket), F.col("_before"))
    starts = (rows.join(last_seen, keys, "left")
              .withColumn("_new", F.col("_t").isNull() | prev.isNull() | ((F.col("_t") - prev) > gap_minutes * 60_000_000))
              .drop("_before"))

    start_ts = F.when(F.col("_new"), F.col(ts))
    open_start = (starts.groupBy(*keys).agg(F.max(start_ts).alias("_last_start"))
                  .withColumn("_carried", F.last("_last_start", ignorenulls=True)
                              .over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)))
                  .select(*keys, "_carried"))
    own = F.max(start_ts).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (starts.join(open_start, keys, "left")
                .withColumn("session_start", F.when(F.col("_new"), F.col(ts)).otherwise(F.coalesce(own, F.col("_carried")))))
    return numbered.drop("_t", "_bucket", "_new", "_carried")


def order_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's orders into sessions and form a basket per session.

    Orders are first reduced to one row per (user, order) so the session
    window sorts orders, not lines.  Output: ``user_id, session_start,
    session_end, order_count, items``.
    """
    kept = lines.where(F.col("user_id").isNotNull() & F.col("order_id").isNotNull()
                       & F.col("order_timestamp").isNotNull())
    orders = kept.groupBy("user_id", "order_id").agg(F.min("order_timestamp").alias("order_timestamp"))
    sess = sessions(orders, "user_id", "order_timestamp", gap_minutes, order_key=["order_id"])
    line_sessions = kept.join(sess.select("user_id", "order_id", "session_start"), ["user_id", "order_id"])
    items = basket_items(line_sessions, ["user_id", "session_start"])
    spans = sess.groupBy("user_id", "session_start").agg(
        F.max("order_timestamp").alias("session_end"),
        F.count_distinct("order_id").alias("order_count"))
    return spans.join(items, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", "order_count",
        F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items"))
