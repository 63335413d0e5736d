"""Itemset and rule mining jobs over order baskets, sessions and time slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import itemsets as itemset_ops
from cartlens.operators import mining, revenue_sets, significance
from cartlens.operators.baskets import basket_items, sessions
from cartlens.operators.versions import latest_version
from cartlens.plans.common import DEFAULTS, MiningParams, order_baskets, scored_rules_from_baskets
from cartlens.session import materialize
from cartlens.sources import tables

ITEMSET_COLUMNS = ["itemsets", "freq", "support", "length"]
RULE_COLUMNS = ["antecedents", "consequents", *mining.METRIC_COLUMNS]


def order_itemsets(spark: SparkSession, data_dir: str, min_support: float = DEFAULTS.min_support,
                   level: str = "category") -> DataFrame:
    return mining.frequent_itemsets(order_baskets(spark, data_dir, level), min_support)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category sets held by at least 5% of order baskets."""
    return order_itemsets(spark, data_dir).select(*ITEMSET_COLUMNS)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split of every frequent category set, with its basket counts."""
    return mining.association_rules(order_itemsets(spark, data_dir))


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order rules scored with the twelve interest measures."""
    return mining.rule_metrics(association_rules(spark, data_dir))


def prune_rules(spark: SparkSession, data_dir: str, metric: str = DEFAULTS.metric,
                min_threshold: float = DEFAULTS.min_threshold) -> DataFrame:
    """Scored rules whose chosen metric reaches the threshold."""
    return mining.prune_rules(rule_metrics(spark, data_dir), metric, min_threshold)


def top_rules(spark: SparkSession, data_dir: str, params: MiningParams = DEFAULTS) -> DataFrame:
    """The first 50 pruned rules in rule order meeting confidence and lift."""
    scored = prune_rules(spark, data_dir, params.metric, params.min_threshold)
    return mining.top_rules(scored, params.min_confidence, params.min_lift, params.max_rules)


def format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top rules as readable labels with rounded headline metrics."""
    return mining.format_rules(top_rules(spark, data_dir)).select(*RULE_COLUMNS)


PRODUCT_PARAMS = MiningParams(level="product_name", min_support=0.01)


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase rules between product names."""
    ranked = top_rules_for(order_baskets(spark, data_dir, "product_name"), PRODUCT_PARAMS)
    return ranked.select("rank", "antecedents", "consequents", "support", "confidence", "lift")


def top_rules_for(baskets: DataFrame, params: MiningParams) -> DataFrame:
    scored = scored_rules_from_baskets(baskets, params)
    return mining.top_rules(scored, params.min_confidence, params.min_lift, params.max_rules)


def _kept_grouped_rules(baskets: DataFrame, group: str, params: MiningParams = DEFAULTS) -> DataFrame:
    scored = scored_rules_from_baskets(baskets, params, (group,))
    return mining.threshold_rules(scored, params.min_confidence, params.min_lift)


def _dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir).where(
        F.col("order_timestamp").isNotNull() & F.col("order_id").isNotNull()
        & F.col("product_category").isNotNull())


def monthly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules mined separately for each calendar month, in one set of jobs."""
    lines = _dated_lines(spark, data_dir).withColumn("month", F.date_format("order_timestamp", "yyyy-MM"))
    baskets = basket_items(lines, ["month", "order_id"])
    kept = _kept_grouped_rules(baskets, "month")
    return kept.select("month", "antecedents", "consequents", "support", "confidence", "lift", "n_baskets")


def cohort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules per customer cohort (the quarter of the user's first order)."""
    lines = _dated_lines(spark, data_dir).where(F.col("user_id").isNotNull())
    first = lines.groupBy("user_id").agg(F.min("order_timestamp").alias("_first"))
    cohort = F.concat(F.year("_first").cast("string"), F.lit("-Q"), F.quarter("_first").cast("string"))
    with_cohort = lines.join(first.select("user_id", cohort.alias("cohort")), "user_id")
    baskets = basket_items(with_cohort, ["cohort", "order_id"])
    kept = _kept_grouped_rules(baskets, "cohort")
    return kept.select("cohort", "antecedents", "consequents", "support", "confidence", "lift", "n_baskets")


def rule_drift(spark: SparkSession, data_dir: str, first_year: int = 2023, second_year: int = 2024) -> DataFrame:
    """Rules kept in either of two years, with both lifts and whether they
    appeared, disappeared or held."""
    lines = (_dated_lines(spark, data_dir).withColumn("year", F.year("order_timestamp"))
             .where(F.col("year").isin(first_year, second_year)))
    kept = _kept_grouped_rules(basket_items(lines, ["year", "order_id"]), "year")
    a = kept.where(F.col("year") == first_year).select("antecedents", "consequents",
                                                       F.col("lift").alias(f"lift_{first_year}"))
    b = kept.where(F.col("year") == second_year).select("antecedents", "consequents",
                                                        F.col("lift").alias(f"lift_{second_year}"))
    both = a.join(b, ["antecedents", "consequents"], "full_outer")
    la, lb = F.col(f"lift_{first_year}"), F.col(f"lift_{second_year}")
    status = (F.when(la.isNotNull() & lb.isNotNull(), F.lit("both"))
              .when(la.isNotNull(), F.lit(f"only_{first_year}")).otherwise(F.lit(f"only_{second_year}")))
    return both.select("antecedents", "consequents", la, lb, status.alias("status"))


def cart_sessions(events: DataFrame, catalogue: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Browsing sessions per device with the catalogue categories kept in the cart.

    Copies of an event count once.  A product is kept when its added units
    (add, purchase) minus removed units (remove) are positive; products
    missing from the catalogue are ignored.  Every session is a basket, empty
    or not.
    """
    unique = latest_version(events, "event_id", "received_at")
    sess = sessions(unique, "device_id", "event_time", gap_minutes, order_key=["event_id"])
    signed = (F.when(F.col("event_type").isin("add", "purchase"), F.col("quantity"))
              .when(F.col("event_type") == "remove", -F.col("quantity")).otherwise(F.lit(0)))
    per_product = (sess.groupBy("device_id", "session_start", "product_id")
                   .agg(F.sum(signed).alias("_net")))
    kept = (per_product.where(F.col("_net") > 0)
            .join(catalogue.select("product_id", "product_category"), "product_id")
            .groupBy("device_id", "session_start")
            .agg(F.array_sort(F.collect_set("product_category")).alias("items")))
    every = sess.select("device_id", "session_start").distinct()
    return (every.join(kept, ["device_id", "session_start"], "left")
            .select("device_id", "session_start",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def cart_session_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules mined from browsing sessions instead of orders."""
    baskets = cart_sessions(tables.cart_events(spark, data_dir), tables.products(spark, data_dir))
    ranked = top_rules_for(baskets, DEFAULTS)
    return ranked.select("rank", "antecedents", "consequents", "support", "confidence", "lift")


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent category sets contained in no larger frequent set."""
    return itemset_ops.maximal_itemsets(order_itemsets(spark, data_dir)).select(*ITEMSET_COLUMNS)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent category sets with no larger superset of equal count."""
    return itemset_ops.closed_itemsets(order_itemsets(spark, data_dir)).select(*ITEMSET_COLUMNS)


def support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per support bin, twenty equal-width bins."""
    return itemset_ops.support_histogram(spark, order_itemsets(spark, data_dir))


def itemset_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per length."""
    return itemset_ops.itemset_size_counts(order_itemsets(spark, data_dir))


def high_revenue_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Every category set whose joint purchases bring at least 2% of revenue."""
    return revenue_sets.high_revenue_itemsets(revenue_sets.basket_revenue(tables.order_lines(spark, data_dir)), min_share)


def rule_significance(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """All rules of the sets on at least 1% of orders, with p-values corrected for testing many."""
    found = mining.frequent_itemsets(order_baskets(spark, data_dir), min_support)
    return significance.rule_significance(materialize(mining.association_rules(found), "candidate-rules"))
