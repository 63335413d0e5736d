"""Reading the project tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = [
    "line_id", "order_id", "user_id", "product_id", "product_name",
    "product_category", "quantity", "item_price", "order_timestamp",
    "days_since_last_order", "is_reorder", "ingested_at",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def cart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_snapshots")


def cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_events")


def rule_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_exports")


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_feed")
