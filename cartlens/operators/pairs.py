"""Pair co-occurrence: how often two items share a basket, or follow each other
from one basket to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import exact_ratio


def item_pairs(items: Column) -> Column:
    """All (item_a, item_b) structs with item_a before item_b in a sorted,
    duplicate-free array; a basket's distinct items bound the count."""
    n = F.size(items)
    return F.when(n < 2, F.array().cast("array<struct<item_a:string,item_b:string>>")).otherwise(
        F.flatten(F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(F.slice(items, i + 1, n - i),
                                  lambda y: F.struct(F.element_at(items, i).alias("item_a"), y.alias("item_b"))))))


def fold_baskets(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Identical baskets folded into one row with a ``weight``: the aggregate
    combines map-side, so a hot basket content costs one row per task."""
    return baskets.groupBy(*group_cols, "items").agg(F.count(F.lit(1)).alias("weight"))


def pair_cooccurrence(baskets: DataFrame, n_baskets: int) -> DataFrame:
    """Every pair of items sharing a basket, with its count, the counts of its
    two items, support and lift.  ``n_baskets`` counts empty baskets too."""
    folded = fold_baskets(baskets)
    pairs = (folded.select("weight", F.inline(item_pairs(F.col("items"))))
             .groupBy("item_a", "item_b").agg(F.sum("weight").alias("pair_count")))
    singles = (folded.select("weight", F.explode("items").alias("item"))
               .groupBy("item").agg(F.sum("weight").alias("count")))
    a = singles.select(F.col("item").alias("item_a"), F.col("count").alias("count_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("count").alias("count_b"))
    n = F.lit(n_baskets)
    lift = exact_ratio(F.col("pair_count"), n, F.col("count_a"), F.col("count_b"))
    return (pairs.join(a, "item_a").join(b, "item_b")
            .select("item_a", "item_b", F.col("pair_count").cast("long").alias("pair_count"),
                    F.col("count_a").cast("long").alias("count_a"), F.col("count_b").cast("long").alias("count_b"),
                    (F.col("pair_count") / n).alias("support"), lift.alias("lift")))


def cross_sell(pairs: DataFrame, top_n: int = 3) -> DataFrame:
    """For every item, the ``top_n`` partners by confidence (both / item),
    then lift, then partner label."""
    forward = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("partner"),
                           (F.col("pair_count") / F.col("count_a")).alias("confidence"), "lift")
    backward = pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("partner"),
                            (F.col("pair_count") / F.col("count_b")).alias("confidence"), "lift")
    both = forward.unionByName(backward)
    w = Window.partitionBy("item").orderBy(F.col("confidence").desc(), F.col("lift").desc(), F.col("partner"))
    return (both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
            .select("item", "rank", "partner", "confidence", "lift"))


def pair_trend(folded: DataFrame, period: str = "month") -> DataFrame:
    """Count and lift of every pair in every period that has baskets.

    ``folded`` holds ``(period, items, weight)``.  A pair that shares a basket in
    any period has a row for each period: the count is 0 where it shares none,
    and lift is null where either item is missing.
    """
    singles = (folded.select(period, "weight", F.explode("items").alias("item"))
               .groupBy(period, "item").agg(F.sum("weight").alias("count")))
    counts = (folded.select(period, "weight", F.inline(item_pairs(F.col("items"))))
              .groupBy("item_a", "item_b", period).agg(F.sum("weight").alias("_n"))
              .groupBy("item_a", "item_b")
              .agg(F.map_from_entries(F.collect_list(F.struct(period, "_n"))).alias("_counts")))
    # One row that lists the periods; every pair expands over it locally.
    periods = (folded.groupBy(period).agg(F.sum("weight").alias("n_baskets"))
               .agg(F.collect_list(F.struct(period, "n_baskets")).alias("_periods")))
    grid = (counts.crossJoin(periods).select("item_a", "item_b", "_counts", F.inline("_periods"))
            .withColumn("pair_count", F.coalesce(F.try_element_at("_counts", F.col(period)), F.lit(0))))
    a = singles.select(period, F.col("item").alias("item_a"), F.col("count").alias("count_a"))
    b = singles.select(period, F.col("item").alias("item_b"), F.col("count").alias("count_b"))
    return (grid.join(a, [period, "item_a"], "left").join(b, [period, "item_b"], "left")
            .select(period, "item_a", "item_b", "pair_count",
                    exact_ratio(F.col("pair_count"), F.col("n_baskets"), F.col("count_a"), F.col("count_b")).alias("lift")))


def basket_steps(baskets: DataFrame) -> DataFrame:
    """``(items, next_items, weight)``: each basket of a user with the same user's
    next one (by time, then order id), equal steps folded into one row.

    Orders are sorted within (user, day), and a small row for each day carries
    the first basket of the user's next active day.  So an account with a large
    share of all orders is no single task.
    """
    at = ["order_timestamp", "order_id"]
    dated = baskets.withColumn("_day", F.to_date("order_timestamp"))
    following = (dated.groupBy("user_id", "_day").agg(F.min_by("items", F.struct(*at)).alias("_first"))
                 .select("user_id", "_day", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_day")).alias("_following")))
    within = F.lead("items").over(Window.partitionBy("user_id", "_day").orderBy(*at))
    return (dated.join(following, ["user_id", "_day"])
            .select("items", F.coalesce(within, "_following").alias("next_items"))
            .where(F.col("next_items").isNotNull())
            .groupBy("items", "next_items").agg(F.count(F.lit(1)).alias("weight")))


def next_items(steps: DataFrame, n_steps: int) -> DataFrame:
    """For every item, the items of the following basket with steps, confidence and lift."""
    pairs = (steps.select("weight", "next_items", F.explode("items").alias("item"))
             .select("weight", "item", F.explode("next_items").alias("next_item"))
             .groupBy("item", "next_item").agg(F.sum("weight").alias("steps")))
    earlier = steps.select("weight", F.explode("items").alias("item")).groupBy("item").agg(F.sum("weight").alias("_x"))
    later = steps.select("weight", F.explode("next_items").alias("next_item")).groupBy("next_item").agg(F.sum("weight").alias("_y"))
    return (pairs.join(earlier, "item").join(later, "next_item")
            .select("item", "next_item", "steps", (F.col("steps") / F.col("_x")).alias("confidence"),
                    exact_ratio(F.col("steps"), F.lit(n_steps), F.col("_x"), F.col("_y")).alias("lift")))
