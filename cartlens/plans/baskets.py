"""Basket and feature jobs: time features, quantile bins, synthetic and order
baskets, the basket matrix and basket-size profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators import baskets as basket_ops
from cartlens.operators import features, synthetic
from cartlens.plans.common import order_baskets
from cartlens.sources import tables


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday name, month name and weekend flag for every line."""
    lines = tables.order_lines(spark, data_dir).select("line_id", "ingested_at", "order_timestamp")
    return features.add_time_features(lines)


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's price labelled low, mid or high by the exact tertiles."""
    lines = tables.order_lines(spark, data_dir).select("line_id", "ingested_at", "item_price")
    low, high = features.exact_cuts(lines, "item_price", [1 / 3, 2 / 3])
    return lines.select("line_id", "ingested_at", "item_price",
                        features.bin_by_cuts(F.col("item_price"), [low, high], features.PRICE_TIERS).alias("price_tier"),
                        F.lit(low).cast("double").alias("cut_low"), F.lit(high).cast("double").alias("cut_high"))


def recency_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line labelled recent, moderate, lapsed or churned by the exact quartiles."""
    lines = tables.order_lines(spark, data_dir).select("line_id", "ingested_at", "days_since_last_order")
    cuts = features.exact_cuts(lines, "days_since_last_order", [0.25, 0.5, 0.75])
    return lines.select("line_id", "ingested_at", "days_since_last_order",
                        features.bin_by_cuts(F.col("days_since_last_order"), cuts,
                                             features.RECENCY_BUCKETS).alias("recency_bucket"),
                        *[F.lit(c).cast("double").alias(n) for c, n in zip(cuts, ["q1", "q2", "q3"])])


def _segment_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir).select(
        "line_id", "ingested_at", "item_price", "days_since_last_order", "is_reorder", "product_category",
        "quantity")


def synthetic_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-baskets of five inside each behavioural segment (seed 42)."""
    return synthetic.synthetic_baskets(_segment_input(spark, data_dir), 5, 42).select(
        "line_id", "ingested_at", "basket_id")


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, basket ids used and first basket id of each behavioural segment."""
    segmented = features.add_segments(_segment_input(spark, data_dir))
    return synthetic.segment_sizes(segmented, 5).select(
        "price_tier", "recency_bucket", "is_reorder", "rows", "baskets", "first_basket_id")


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of synthetic baskets and mean rows per basket."""
    sizes = segment_sizes(spark, data_dir)
    return sizes.agg(F.coalesce(F.sum(F.ceil(F.col("rows") / 5)), F.lit(0)).alias("n_baskets"), F.sum("rows").alias("_rows")).select(
        "n_baskets", F.try_divide(F.col("_rows").cast("double"), F.col("n_baskets").cast("double"))
        .alias("avg_rows_per_basket"))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order baskets: the sorted categories each order kept."""
    return order_baskets(spark, data_dir)


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 basket-by-category matrix in long form."""
    baskets = order_baskets(spark, data_dir)
    lines = tables.order_lines(spark, data_dir)
    universe = lines.where(F.col("product_category").isNotNull()).select(
        F.array(F.col("product_category")).alias("items"))
    labels = basket_ops.item_labels(universe)
    return basket_ops.basket_matrix_long(baskets, labels, "order_id")


def size_summary(sizes: DataFrame) -> DataFrame:
    s = F.col("size")
    return sizes.agg(F.count(F.lit(1)).alias("count"), F.avg(s.cast("double")).alias("mean"),
                     F.stddev_samp(s.cast("double")).alias("stddev"), F.min(s).alias("min"),
                     F.percentile(s, [0.25, 0.5, 0.75]).alias("_q"), F.max(s).alias("max")).select(
        "count", "mean", "stddev", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), "max")


def basket_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of categories per order basket."""
    return size_summary(order_baskets(spark, data_dir).select(F.size("items").alias("size")))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order baskets hold each number of distinct categories."""
    sizes = (order_baskets(spark, data_dir).groupBy(F.size("items").cast("int").alias("size"))
             .agg(F.count(F.lit(1)).alias("baskets")))
    return sizes.withColumn("share", F.col("baskets") / F.sum("baskets").over(Window.partitionBy())).orderBy("size")


def session_baskets(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's orders grouped into sessions by time gap, with a category basket per session."""
    return basket_ops.order_sessions(tables.order_lines(spark, data_dir), gap_minutes)
