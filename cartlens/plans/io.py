"""Source and sink jobs: parsing raw export lines and exporting rules as CSV."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import mining
from cartlens.plans import rules as rule_jobs
from cartlens.session import materialize, work_dir
from cartlens.sources import rules_csv, tables
from cartlens.sources.feed import parse_lines, split_parsed

TRANSACTION_COLUMNS = ["file_name", "line_no", "order_id", "user_id", "product_id", "product_name",
                       "product_category", "quantity", "item_price", "order_timestamp",
                       "days_since_last_order", "is_reorder"]


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw export lines; a missing path fails with FileNotFoundError."""
    try:
        return spark.read.parquet(path).select("feed_line_id", "file_name", "line_no", "line")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"no export lines at {path}") from err
        raise


def load_transactions(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed transactions from the raw export lines at ``path``; lines that do
    not parse go to the quarantine table at ``quarantine_path`` when given."""
    good, bad = split_parsed(materialize(parse_lines(read_feed_lines(spark, path)), "parsed-lines"))
    if quarantine_path is not None:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return good.select(*TRANSACTION_COLUMNS)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions parsed from the raw export lines, bad lines quarantined."""
    quarantine = os.path.join(work_dir(spark, "read_transactions"), "quarantine")
    return load_transactions(spark, tables.table_path(data_dir, "raw_feed"), quarantine)


def export_rules(rules: DataFrame, path: str) -> DataFrame:
    """Format the kept rules, write them to ``path`` as CSV and read them back."""
    rules_csv.write_rules_csv(mining.format_rules(rules), path)
    return rules_csv.read_rules_csv(rules.sparkSession, path)


def write_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept order rules exported as CSV (twice, to show overwrite) and read back."""
    path = os.path.join(work_dir(spark, "write_rules"), "association_rules")
    top = materialize(rule_jobs.top_rules(spark, data_dir), "top-rules")
    export_rules(top, path)
    return export_rules(top, path)
