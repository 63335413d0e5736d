"""Data-quality and maintenance jobs over order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.timecols import utc_date
from cartlens.operators import quality
from cartlens.operators.keyed_table import LatestVersionTable
from cartlens.operators.versions import latest_version
from cartlens.plans.reports import valid_lines
from cartlens.session import work_dir
from cartlens.sources import tables
from cartlens.sources.tables import ORDER_LINE_COLUMNS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the valid version of every order line as a table at ``path``."""
    return write_table(latest_version(lines, "line_id", "ingested_at"), path)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line id, the latest delivery, written as a clean table."""
    out = work_dir(spark, "dedupe_order_lines")
    return dedupe_lines(tables.order_lines(spark, data_dir), os.path.join(out, "order_lines_clean"))


def net_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept units and net revenue per order and product, returns netted."""
    return quality.net_order_lines(valid_lines(spark, data_dir))


def recompute_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated against computed days since the user's previous order."""
    return quality.recompute_order_gaps(tables.order_lines(spark, data_dir))


def recompute_reorder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated against computed reorder flags, line by line."""
    return quality.recompute_reorder_flags(valid_lines(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: lines, late lines and the largest arrival delay."""
    return quality.late_lines_report(tables.order_lines(spark, data_dir))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line categories completed from the catalogue, with their source."""
    return quality.fill_missing_categories(valid_lines(spark, data_dir), tables.products(spark, data_dir))


def quarantine_lines(valid: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write fit lines to one table and unfit lines with their reasons to a
    quarantine table; return the quarantine."""
    good, bad = quality.split_invalid(valid)
    good.write.mode("overwrite").parquet(valid_path)
    return write_table(bad.select("line_id", "order_id", "reasons"), quarantine_path)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines unfit for analysis with every reason they fail."""
    out = work_dir(spark, "quarantine_invalid_lines")
    return quarantine_lines(valid_lines(spark, data_dir), os.path.join(out, "valid"), os.path.join(out, "quarantine"))


def merge_arrivals(table: LatestVersionTable, lines: DataFrame) -> None:
    """Upsert order lines into ``table``, a batch for each UTC arrival date.
    One day and a backfill of many days are the same call."""
    table.merge(lines, utc_date(F.col("ingested_at")))


def merge_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean order-line table kept current by daily upserts.  After a restart
    the job goes on from the last recorded day, which is merged once more."""
    table = LatestVersionTable(spark, work_dir(spark, "merge_line_corrections"))
    lines = tables.order_lines(spark, data_dir)
    merge_arrivals(table, lines)
    merge_arrivals(table, lines.where(utc_date(F.col("ingested_at")).cast("string") >= table.last_batch()))
    return table.read().select(*ORDER_LINE_COLUMNS)
