"""From raw deliveries to published rules, with what changed since the last run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.numeric import round_half_even
from cartlens.operators.baskets import basket_items
from cartlens.operators.versions import latest_version
from cartlens.plans.common import DEFAULTS
from cartlens.plans.io import export_rules
from cartlens.plans.recommendations import latest_exported_rules
from cartlens.plans.rules import top_rules_for
from cartlens.session import materialize, work_dir
from cartlens.sources import tables


def publish_rules(lines: DataFrame, catalogue: DataFrame, exports: DataFrame, rules_path: str,
                  quarantine_path: str) -> DataFrame:
    """Mine rules on catalogue categories, export them, and compare with the last export.

    The valid version of each line takes its product's catalogue category.  Lines
    whose product the catalogue lacks go to ``quarantine_path``; the new rules go
    to ``rules_path`` as CSV.  Returns the rules of either run with both lifts
    and a status: new, kept or dropped.
    """
    listed = catalogue.select("product_id", F.col("product_category").alias("_category"), F.lit(True).alias("_listed"))
    valid = materialize(latest_version(lines).join(listed, "product_id", "left"), "catalogued-lines")
    (valid.where("_listed is null").select(*lines.columns)
     .write.mode("overwrite").parquet(quarantine_path))
    new = materialize(top_rules_for(basket_items(valid.where("_listed"), item="_category"), DEFAULTS), "published-rules")
    export_rules(new, rules_path)

    sides = ["antecedents", "consequents"]
    last = latest_exported_rules(exports).groupBy(*sides).agg(F.max_by("lift", "export_id").alias("previous_lift"), F.lit(True).alias("_last"))
    both = new.select(*sides, round_half_even(F.col("lift")).alias("lift"), F.lit(True).alias("_new")).join(last, sides, "full_outer")
    status = F.when(F.col("_last").isNull(), "new").when(F.col("_new").isNull(), "dropped").otherwise("kept")
    return both.select(*sides, "lift", "previous_lift", status.alias("status"))


def publish_clean_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category rules of the cleaned order lines and report the changes."""
    out = work_dir(spark, "publish_clean_rules")
    return publish_rules(tables.order_lines(spark, data_dir), tables.products(spark, data_dir), tables.rule_exports(spark, data_dir),
                         os.path.join(out, "association_rules"), os.path.join(out, "quarantine"))
