"""Approximate operators with stated error bounds: frequent values by bounded
sketches, and hash-based basket sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_values(rows: DataFrame, col: str, share: float, tracked: int, counted: Column | None = None) -> DataFrame:
    """``(value, est)`` for the values of ``col`` on at least ``share`` of all
    rows, or of those for which ``counted`` holds.  Nulls are no value.

    One pass fills a sketch of ``tracked`` counters in each task.  An estimate is
    off by at most 2.7 / ``tracked`` of all rows; a smaller share is refused, and
    so is a result with more values than the sketch returns.
    """
    if share * tracked < 2.7:
        raise ValueError(f"{tracked} counters can't tell values on a share of {share}")
    n = F.count_if(counted) if counted is not None else F.count(F.lit(1))
    found = rows.agg(n.alias("n"), F.expr(f"approx_top_k(`{col}`, {min(tracked, 10_000)}, {tracked})").alias("top"))
    least = F.col("n") * share
    cut_off = (F.size("top") >= min(tracked, 10_000)) & (F.element_at("top", -1)["count"] >= least)
    checked = F.when(cut_off, F.raise_error(F.lit("more frequent values than the sketch returns"))).otherwise(F.col("top"))
    return (found.withColumn("top", checked.cast(found.schema["top"].dataType)).select("n", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= least)).select(F.col("item").alias("value"), F.col("count").alias("est")))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep rows whose seeded hash of ``key`` falls below ``fraction``:
    deterministic for a seed and independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(u < F.lit(fraction))


def daily_sketches(rows: DataFrame, at: str, counted: str, precision: int = 14) -> DataFrame:
    """``(day, sketch)``: a HyperLogLog sketch of the values of ``counted`` on each day that has any.
    Its standard error is 1.04 / sqrt(2 ** ``precision``), 0.8% with the default."""
    return (rows.where(F.col(at).isNotNull() & F.col(counted).isNotNull()).groupBy(F.to_date(at).alias("day"))
            .agg(F.hll_sketch_agg(counted, precision).alias("sketch")))


def rolling_distinct(sketches: DataFrame, days: int) -> DataFrame:
    """``(day, est)``: the distinct values of each stored day and the ``days`` - 1 before it, from the sketches alone."""
    reached = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "sketch")
    return (reached.join(sketches.select("day"), "day", "left_semi").groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est")))
