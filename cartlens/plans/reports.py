"""Report jobs over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import reports
from cartlens.operators.versions import latest_version
from cartlens.sources import tables


def valid_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The valid version of each order line (latest arrival per line id), with ``columns``
    besides its id and arrival, or with all; fewer columns are less to shuffle."""
    lines = tables.order_lines(spark, data_dir)
    return latest_version(lines.select("line_id", "ingested_at", *columns) if columns else lines, "line_id", "ingested_at")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct orders, users, products and categories, first and last date."""
    return reports.dataset_summary(tables.order_lines(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category, largest first."""
    return reports.category_counts(tables.order_lines(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, largest first."""
    return reports.revenue_by_category(tables.order_lines(spark, data_dir))


def reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reordered share per category, flagged against the mean of the category rates."""
    return reports.reorder_rate(tables.order_lines(spark, data_dir))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per calendar month."""
    return reports.monthly_orders(tables.order_lines(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per month and category, from the valid lines."""
    return reports.monthly_category_revenue(valid_lines(spark, data_dir))


def weekday_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per weekday and hour."""
    return reports.weekday_hour_orders(tables.order_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue products of each category."""
    return reports.top_products_by_revenue(valid_lines(spark, data_dir), 3)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blank texts per column of the order lines."""
    return reports.null_profile(tables.order_lines(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, category and reorder flag with every subtotal and the grand total."""
    return reports.revenue_subtotals(valid_lines(spark, data_dir))
