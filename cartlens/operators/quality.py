"""Data-quality jobs over order lines: validity reasons, recomputed gaps and
reorder flags, arrival delays, netting and catalogue fill-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, clock_delay_micros, ntz_micros, utc_date
from cartlens.operators.reports import REVENUE_TYPE, line_revenue

# Reasons a line is unfit for analysis, in reporting order, with the first
# plausible order time.
INVALID_REASONS = [
    "null_order_timestamp", "epoch_order_timestamp", "null_category",
    "null_product_name", "null_price", "negative_price", "null_user",
]
EARLIEST_PLAUSIBLE_ORDER_TIME = "2000-01-01 00:00:00"


def invalid_reasons() -> F.Column:
    ts = F.col("order_timestamp")
    checks = [
        ts.isNull(),
        ts < F.lit(EARLIEST_PLAUSIBLE_ORDER_TIME).cast("timestamp_ntz"),
        F.col("product_category").isNull() | (F.trim(F.col("product_category")) == ""),
        F.col("product_name").isNull(),
        F.col("item_price").isNull(),
        F.col("item_price") < 0,
        F.col("user_id").isNull(),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(checks, INVALID_REASONS)])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_invalid(valid_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) where quarantined lines carry ``reasons``."""
    tagged = valid_lines.withColumn("reasons", invalid_reasons())
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad


def net_order_lines(valid_lines: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return (valid_lines.groupBy("order_id", "product_id").agg(
        F.sum(q).cast("long").alias("net_quantity"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("returned_units"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("net_revenue"))
        .withColumn("fully_returned", F.col("net_quantity") <= 0))


def recompute_order_gaps(lines: DataFrame) -> DataFrame:
    """Per order: the stated days since the user's previous order against the
    days computed from order times (whole days, rounded down)."""
    orders = (lines.groupBy("order_id").agg(
        F.max("order_timestamp").alias("order_time"),
        F.max("user_id").alias("user_id"),
        F.max("days_since_last_order").alias("stated_days"))
        .where(F.col("order_time").isNotNull() & F.col("user_id").isNotNull() & F.col("order_id").isNotNull()))
    w = Window.partitionBy("user_id").orderBy("order_time", "order_id")
    prev = F.lag(ntz_micros(F.col("order_time"))).over(w)
    computed = F.floor((ntz_micros(F.col("order_time")) - prev) / F.lit(MICROS_PER_DAY)).cast("int")
    out = orders.withColumn("computed_days", computed)
    same = (F.col("stated_days").isNull() & F.col("computed_days").isNull()) | \
        F.coalesce(F.col("stated_days") == F.col("computed_days"), F.lit(False))
    return out.select("order_id", "user_id", "order_time", "stated_days", "computed_days",
                      same.alias("matches"))


def recompute_reorder_flags(valid_lines: DataFrame) -> DataFrame:
    """A line is a reorder when the same user bought the same product at an
    earlier order time.  The first-purchase table is aggregated map-side and
    joined back; AQE splits a hot (user, product) pair."""
    first = (valid_lines.where(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
             .groupBy("user_id", "product_id").agg(F.min("order_timestamp").alias("_first")))
    joined = valid_lines.join(first, ["user_id", "product_id"], "left")
    computed = (F.when(F.col("user_id").isNull() | F.col("order_timestamp").isNull(), F.lit(None).cast("boolean"))
                .otherwise(F.col("order_timestamp") > F.col("_first")))
    out = joined.withColumn("computed_reorder", computed)
    return out.select("line_id", "is_reorder", "computed_reorder",
                      F.coalesce(F.col("is_reorder") == F.col("computed_reorder"), F.lit(False)).alias("matches"))


def late_lines_report(lines: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per UTC arrival date: lines, lines more than ``late_hours`` late, and the largest delay."""
    delay = clock_delay_micros(F.col("ingested_at"), F.col("order_timestamp"))
    return (lines.where(F.col("order_timestamp").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("_delay") > F.lit(late_hours * MICROS_PER_HOUR)).alias("late_lines"),
                 (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours")))


def fill_missing_categories(valid_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep a line's own category unless null or blank; else take the
    catalogue's; record the source ('line', 'catalogue' or 'none')."""
    cat = catalogue.select("product_id", F.col("product_category").alias("_catalogue_category"))
    joined = valid_lines.select("line_id", "product_id", "product_category").join(cat, "product_id", "left")
    own = F.col("product_category").isNotNull() & (F.trim(F.col("product_category")) != "")
    return joined.select(
        "line_id", "product_id",
        F.when(own, F.col("product_category")).otherwise(F.col("_catalogue_category")).alias("product_category"),
        F.when(own, F.lit("line")).when(F.col("_catalogue_category").isNotNull(), F.lit("catalogue"))
        .otherwise(F.lit("none")).alias("source"))
