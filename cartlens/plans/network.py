"""Co-purchase network jobs: pair table, cross-sell lists, chart tables for
the top rules, and graph analytics (components, PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.items import label
from cartlens.operators import communities, graph, mining, pairs
from cartlens.operators.baskets import basket_items, dated_baskets
from cartlens.plans import rules as rule_jobs
from cartlens.plans.common import order_baskets
from cartlens.session import materialize
from cartlens.sources import tables


def order_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = order_baskets(spark, data_dir).persist()
    n = baskets.count()
    return pairs.pair_cooccurrence(baskets, n)


def pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category pair bought together at least once, with counts, support and lift."""
    return order_pair_table(spark, data_dir)


def cross_sell_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the three categories most often bought with it."""
    return pairs.cross_sell(order_pair_table(spark, data_dir), 3)


def category_pair_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How buying two categories together changes from month to month."""
    lines = tables.order_lines(spark, data_dir).withColumn("month", F.date_format("order_timestamp", "yyyy-MM"))
    folded = pairs.fold_baskets(basket_items(lines, ["month", "order_id"]), ["month"])
    return pairs.pair_trend(materialize(folded, "monthly-baskets"))


def next_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, what the same customers buy in their next order."""
    baskets = dated_baskets(tables.order_lines(spark, data_dir)).where("order_timestamp is not null and user_id is not null")
    steps = materialize(pairs.basket_steps(baskets), "basket-steps")
    found = pairs.next_items(steps, steps.agg(F.sum("weight")).first()[0] or 0)
    return found.withColumnsRenamed({"item": "category", "next_item": "next_category"})


def rule_scatter(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Support, confidence, lift and point size of the top rules (scatter chart data)."""
    top = rule_jobs.top_rules(spark, data_dir).where(F.col("rank") <= top_n)
    return top.select("rank", label(F.col("antecedents")).alias("antecedents"),
                      label(F.col("consequents")).alias("consequents"), "support", "confidence", "lift",
                      (F.col("lift") * 80).alias("point_size"))


def lift_table(top: DataFrame, top_n: int = 15) -> DataFrame:
    """Antecedent-by-consequent max lift of ranked rules, restricted to the
    ``top_n`` labels each way and zero-filled (heatmap data).

    The kept labels number at most ``top_n`` per side, so they and the
    ``top_n x top_n`` grid are small by construction.
    """
    formatted = mining.format_rules(top.where(F.col("rank") <= 5 * top_n))
    cells = materialize(formatted.groupBy(F.col("antecedents").alias("antecedent"), F.col("consequents").alias("consequent"))
                        .agg(F.max("lift").alias("lift")), "lift-table")

    def leaders(side: str) -> list[str]:
        rows = (cells.groupBy(side).agg(F.max("lift").alias("_m"))
                .orderBy(F.col("_m").desc(), F.col(side)).limit(top_n).collect())
        return [r[0] for r in rows]

    keep_rows, keep_cols = leaders("antecedent"), leaders("consequent")
    grid = top.sparkSession.createDataFrame([(a, c) for a in keep_rows for c in keep_cols],
                                            "antecedent string, consequent string")
    return (grid.join(cells, ["antecedent", "consequent"], "left")
            .select("antecedent", "consequent", F.coalesce("lift", F.lit(0.0)).alias("lift")))


def lift_matrix(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """The lift table of the strongest order rules."""
    return lift_table(rule_jobs.top_rules(spark, data_dir), top_n)


def rule_graph_edges(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Directed edges of the top rules, weighted by lift and confidence."""
    top = rule_jobs.top_rules(spark, data_dir).where(F.col("rank") <= top_n)
    return graph.rule_graph_edges(mining.format_rules(top))


def rule_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the rule network with degree and display size."""
    return graph.rule_graph_nodes(rule_graph_edges(spark, data_dir))


def rule_graph_components(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          min_lift: float = 1.2) -> DataFrame:
    """Categories grouped by strong co-purchase links (connected components)."""
    baskets = order_baskets(spark, data_dir).persist()
    n = baskets.count()
    table = pairs.pair_cooccurrence(baskets, n)
    strong = table.where((F.col("support") >= min_support) & (F.col("lift") >= min_lift)).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    nodes = baskets.select(F.explode("items").alias("item")).distinct()
    return graph.connected_components(nodes, strong)


def rule_graph_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of categories in the network of single-item rules."""
    pruned = rule_jobs.prune_rules(spark, data_dir)
    edges = (pruned.where((F.size("antecedents") == 1) & (F.size("consequents") == 1))
             .select(F.element_at("antecedents", 1).alias("src"), F.element_at("consequents", 1).alias("dst"),
                     F.col("lift").alias("weight")))
    return graph.weighted_pagerank(edges, damping)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped by what is bought together, at least as well as their catalogue categories do."""
    lines = tables.order_lines(spark, data_dir).withColumn("product_id", F.col("product_id").cast("string"))
    folded = materialize(pairs.fold_baskets(basket_items(lines, "order_id", "product_id")), "product-baskets")
    nodes = materialize(folded.select(F.explode(F.col("items").cast("array<bigint>")).alias("item")).distinct(), "product-nodes")
    edges = (folded.select("weight", F.inline(pairs.item_pairs(F.col("items")))).groupBy("item_a", "item_b").agg(F.sum("weight").alias("weight"))
             .select(F.col("item_a").cast("long").alias("src"), F.col("item_b").cast("long").alias("dst"), "weight"))
    edges = materialize(edges, "product-edges")
    linked = graph.connected_components(nodes, edges).select("item", F.col("component").cast("string").alias("community"))
    catalogue = tables.products(spark, data_dir).select(F.col("product_id").alias("item"), F.col("product_category").alias("community"))
    sorted_in = nodes.join(catalogue, "item", "left").select("item", F.coalesce("community", F.lit("")).alias("community"))
    return communities.communities(nodes, edges, [linked, sorted_in]).withColumnRenamed("item", "product_id")
