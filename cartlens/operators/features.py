"""Row features: time of day and week, and quantile bins of price and recency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Price tier labels, cheapest first.
PRICE_TIERS = ["low", "mid", "high"]
# Recency bucket labels, most recent first.
RECENCY_BUCKETS = ["recent", "moderate", "lapsed", "churned"]


def time_columns(ts: Column) -> dict[str, Column]:
    """Hour, full English weekday and month names, and a weekend flag, from a
    wall-clock timestamp as stored.  A null time gives null parts and a false flag."""
    return {
        "hour": F.hour(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "month": F.date_format(ts, "MMMM"),
        "is_weekend": F.coalesce(F.weekday(ts) >= 5, F.lit(False)),
    }


def add_time_features(df: DataFrame, ts: str = "order_timestamp") -> DataFrame:
    return df.withColumns(time_columns(F.col(ts)))


def exact_cuts(df: DataFrame, col: str, probabilities: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles of the non-null values of ``col``.

    Spark's exact ``percentile`` keeps one counter per distinct value, so its
    memory follows the number of distinct prices or day counts, not rows.  The
    cuts are a handful of scalars and return to the driver.
    """
    row = df.agg(F.percentile(F.col(col).cast("double"), list(probabilities)).alias("q")).first()
    q = row["q"] if row is not None else None
    return list(q) if q is not None else [None] * len(probabilities)


def approx_cuts(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> list[float | None]:
    """Quantiles from Spark's mergeable quantile sketch; rank error about 1/accuracy."""
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probabilities), accuracy).alias("q")).first()
    q = row["q"] if row is not None else None
    return list(q) if q is not None else [None] * len(probabilities)


def bin_by_cuts(value: Column, cuts: Sequence[float | None], labels: Sequence[str]) -> Column:
    """Right-closed bins: ``value <= cuts[0]`` gets ``labels[0]`` and so on; the
    last label takes the rest.  A null value stays null; repeated cuts leave a
    bin empty."""
    v = value.cast("double")
    expr = None
    for cut, name in zip(cuts, labels[:-1]):
        cond = v <= F.lit(cut).cast("double")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.when(v.isNull(), F.lit(None).cast("string")) if expr is None else expr
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def price_tier(df: DataFrame, cuts: Sequence[float | None]) -> Column:
    return bin_by_cuts(F.col("item_price"), cuts, PRICE_TIERS)


def recency_bucket(df: DataFrame, cuts: Sequence[float | None]) -> Column:
    return bin_by_cuts(F.col("days_since_last_order"), cuts, RECENCY_BUCKETS)


def add_segments(lines: DataFrame) -> DataFrame:
    """Add ``price_tier`` and ``recency_bucket`` from exact tertiles and quartiles."""
    price_cuts = exact_cuts(lines, "item_price", [1 / 3, 2 / 3])
    day_cuts = exact_cuts(lines, "days_since_last_order", [0.25, 0.5, 0.75])
    return lines.withColumns({
        "price_tier": bin_by_cuts(F.col("item_price"), price_cuts, PRICE_TIERS),
        "recency_bucket": bin_by_cuts(F.col("days_since_last_order"), day_cuts, RECENCY_BUCKETS),
    })
