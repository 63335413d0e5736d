"""Jobs that follow customers over time: clicks before a purchase, visits side by side,
and what is bought one order after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import journeys, sequences
from cartlens.operators.baskets import dated_baskets
from cartlens.plans.reports import valid_lines
from cartlens.sources import tables


def last_add_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchased line with the customer's latest earlier add-to-cart click on the product."""
    lines = valid_lines(spark, data_dir).where("quantity > 0").select("line_id", "user_id", "product_id", "order_timestamp")
    adds = tables.cart_events(spark, data_dir).where("event_type = 'add' and user_id is not null")
    linked = journeys.latest_earlier(lines, adds, ["user_id", "product_id"], "order_timestamp", F.struct("event_time", "event_id", "channel"), "event_time")
    return linked.select("line_id", "event.event_id", "event.channel", "event.event_time")


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits on different devices that ran at the same time and touched the same product."""
    found = journeys.overlapping_visits(journeys.device_visits(tables.cart_events(spark, data_dir)))
    return found.select("device_a", "start_a", "device_b", "start_b", "overlap_start", "overlap_end", "shared_products")


def purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.1) -> DataFrame:
    """Every sequence of category sets that at least a tenth of the customers buy in order."""
    baskets = dated_baskets(tables.order_lines(spark, data_dir)).where("order_timestamp is not null and user_id is not null")
    return sequences.frequent_sequences(baskets, min_support)
