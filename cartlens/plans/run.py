"""The whole basket-analysis run and its preprocessing entry point."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.items import label
from cartlens.operators import graph, itemsets, mining, recommend, reports, synthetic
from cartlens.operators.baskets import basket_items, item_column
from cartlens.operators.features import add_time_features
from cartlens.plans.baskets import size_summary
from cartlens.plans.common import DEFAULTS, MiningParams
from cartlens.plans.network import lift_table
from cartlens.session import materialize, work_dir
from cartlens.sources import rules_csv, tables
from cartlens.sources.csv_files import read_transactions_csv

# Demo shopping baskets for the run's recommendation step.
DEMO_BASKETS = [["Pantry", "Bakery"], ["Dairy & Eggs", "Fresh Produce"], ["Cleaning Supplies"],
                ["Snacks", "Beverages"]]


def synthetic_item_baskets(lines: DataFrame, level: str = "category", basket_size: int = 5, seed: int = 42) -> DataFrame:
    assigned = synthetic.synthetic_baskets(lines, basket_size, seed)
    return basket_items(assigned.where(F.col("basket_id").isNotNull()), "basket_id", item_column(level))


def synthetic_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic baskets of five by category, described by their distinct categories."""
    baskets = synthetic_item_baskets(tables.order_lines(spark, data_dir))
    return size_summary(baskets.select(F.size("items").alias("size")))


def line_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The run's small report tables over the lines themselves, the same at every item level."""
    return {
        "summary": reports.dataset_summary(lines),
        "time_features": (add_time_features(lines).groupBy("month", "day_of_week", "is_weekend", "hour")
                          .agg(F.count(F.lit(1)).alias("rows"))),
        "category_counts": reports.category_counts(lines),
        "revenue_by_category": reports.revenue_by_category(lines),
        "reorder_rate": reports.reorder_rate(lines),
        "monthly_orders": reports.monthly_orders(lines),
    }


def run_basket_analysis(lines: DataFrame, baskets: DataFrame, out_dir: str, params: MiningParams = DEFAULTS,
                        top_k: int = 5, profile: dict[str, DataFrame] | None = None) -> DataFrame:
    """Profile ``lines``, mine and export the rules of ``baskets``, and write the
    report tables and demo recommendations under ``out_dir``.

    ``baskets`` has one id column and ``items``, at the item level that
    ``params`` names.  Runs over the same lines can share their ``line_tables``
    as ``profile``.  Returns a manifest: one row per written table with its row
    count.
    """
    spark = lines.sparkSession
    item_column(params.level)  # an unknown level fails before anything is written
    profile = profile or line_tables(lines)
    written: list[tuple[str, int]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        written.append((name, back.count()))
        return back

    for name in ("summary", "time_features"):
        save(name, profile[name])
    baskets = save("baskets", baskets)
    found = save("frequent_itemsets", mining.frequent_itemsets(baskets, params.min_support))
    scored = mining.prune_rules(mining.rule_metrics(mining.association_rules(found)), params.metric,
                                 params.min_threshold)
    top = save("top_rules", mining.top_rules(scored, params.min_confidence, params.min_lift, params.max_rules))
    rules_csv.write_rules_csv(mining.format_rules(top), os.path.join(out_dir, "association_rules_csv"))
    for name in ("category_counts", "revenue_by_category", "reorder_rate", "monthly_orders"):
        save(name, profile[name])
    save("support_histogram", itemsets.support_histogram(spark, found))
    save("itemset_size_counts", itemsets.itemset_size_counts(found))
    save("rule_scatter", top.select("rank", label(F.col("antecedents")).alias("antecedents"),
                                    label(F.col("consequents")).alias("consequents"), "support", "confidence",
                                    "lift", (F.col("lift") * 80).alias("point_size")))
    save("lift_table", lift_table(top))
    edges = save("rule_graph_edges", graph.rule_graph_edges(mining.format_rules(top.where(F.col("rank") <= 30))))
    save("rule_graph_nodes", graph.rule_graph_nodes(edges))
    demo = spark.createDataFrame(list(enumerate(DEMO_BASKETS)), "basket_id int, items array<string>")
    save("demo_recommendations", recommend.recommend(demo, recommend.matchable_rules(top), ["basket_id"], top_k))
    return spark.createDataFrame(written, "table_name string, rows bigint")


def basket_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the order lines; the synthetic baskets mine with a
    1% support floor, since pseudo-baskets of five rarely repeat a set."""
    params = replace(DEFAULTS, min_support=0.01, min_confidence=0.1, min_lift=1.0)
    lines = tables.order_lines(spark, data_dir)
    return run_basket_analysis(lines, synthetic_item_baskets(lines, params.level), work_dir(spark, "basket_analysis_run"), params)


def analyze_csv(spark: SparkSession, path: str, out_dir: str, params: MiningParams | Sequence[MiningParams] = DEFAULTS) -> DataFrame:
    """The whole run over the CSV files at ``path``, with orders as baskets.
    Returns the lift table with its ``level``.

    A list of ``params``, one for each level, gives a run each, in a folder of
    ``out_dir`` named after the level.  These runs share the parsed lines and the
    tables that don't depend on the level.
    """
    runs = {out_dir: params} if isinstance(params, MiningParams) else {os.path.join(out_dir, p.level): p for p in params}
    if not isinstance(params, MiningParams) and len(runs) != len(params):
        raise ValueError("each level can be given once")
    items = {folder: item_column(p.level) for folder, p in runs.items()}
    # The runs read the lines about ten times; the files are parsed once.
    lines = materialize(read_transactions_csv(spark, path), "csv-transactions")
    profile = {name: table.persist() for name, table in line_tables(lines).items()}
    for folder, p in runs.items():
        run_basket_analysis(lines, basket_items(lines, "order_id", items[folder]), folder, p, profile=profile)
    for table in profile.values():
        table.unpersist()
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(os.path.join(folder, "lift_table")).select(F.lit(p.level).alias("level"), "antecedent", "consequent", "lift")
        for folder, p in runs.items()))
