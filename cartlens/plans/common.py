"""Inputs shared by the jobs: order baskets and the mined order rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import mining
from cartlens.operators.baskets import basket_items, item_column
from cartlens.sources import tables


@dataclass(frozen=True)
class MiningParams:
    """Thresholds of one mining run (the project defaults)."""

    level: str = "category"
    min_support: float = 0.05
    metric: str = "lift"
    min_threshold: float = 1.0
    min_confidence: float = 0.3
    min_lift: float = 1.0
    max_rules: int | None = 50


DEFAULTS = MiningParams()


def order_baskets(spark: SparkSession, data_dir: str, level: str = "category") -> DataFrame:
    """Order baskets ``(order_id, items)`` at category or product-name level."""
    return basket_items(tables.order_lines(spark, data_dir), "order_id", item_column(level))


def scored_rules_from_baskets(baskets: DataFrame, params: MiningParams = DEFAULTS,
                              group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Mine, split and score: every rule of the frequent itemsets with its metrics,
    pruned by the miner's metric threshold."""
    itemsets = mining.frequent_itemsets(baskets, params.min_support, group_cols)
    rules = mining.association_rules(itemsets, group_cols)
    scored = mining.rule_metrics(rules, group_cols, keep_counts=bool(group_cols))
    return mining.prune_rules(scored, params.metric, params.min_threshold)


def mine_order_rules(spark: SparkSession, data_dir: str, params: MiningParams = DEFAULTS) -> DataFrame:
    """The kept order rules: ranked, unrounded, at most ``max_rules``."""
    baskets = order_baskets(spark, data_dir, params.level)
    scored = scored_rules_from_baskets(baskets, params)
    return mining.top_rules(scored, params.min_confidence, params.min_lift, params.max_rules)


def formatted_order_rules(spark: SparkSession, data_dir: str, params: MiningParams = DEFAULTS) -> DataFrame:
    """The kept order rules with labels and rounded headline metrics, plus ``rank``."""
    return mining.format_rules(mine_order_rules(spark, data_dir, params))
