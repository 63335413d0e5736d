"""Item sets that bring a large share of revenue, however rarely they are bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

_MONEY = "decimal(38,4)"


def basket_revenue(lines: DataFrame, item: str = "product_category") -> DataFrame:
    """``(order_id, item, amount)``: the items that each order kept, with what its lines of them brought."""
    amount = F.sum(F.col("quantity") * F.col("item_price")).cast(_MONEY)
    return (lines.where(F.col("order_id").isNotNull() & F.col(item).isNotNull())
            .groupBy("order_id", F.col(item).alias("item")).agg(F.sum("quantity").alias("_net"), F.coalesce(amount, F.lit(0).cast(_MONEY)).alias("amount"))
            .where("_net > 0").drop("_net"))


def high_revenue_itemsets(amounts: DataFrame, min_share: float) -> DataFrame:
    """``(itemsets, freq, revenue, revenue_share)`` of every set that brings ``min_share`` of revenue.

    A larger set can bring more than its subsets, so support-like pruning doesn't hold.
    Sets grow by later items only.  What a set and all later items of its baskets bring
    bounds every set grown from it, and a set is dropped once this bound is too low.
    Items that cost money count as nothing in the bound.
    """
    amounts = materialize(amounts, "basket-revenue")
    total = amounts.agg(F.sum("amount")).first()[0] or 0
    nothing = F.lit(0).cast(_MONEY)
    rows = (amounts.where(F.lit(total > 0)).groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("item", "amount"))).alias("rest"))
            .select(F.array().cast("array<string>").alias("itemsets"), nothing.alias("amount"), "rest"))
    share = lambda c: F.col(c).cast("double") / F.lit(float(total or 1))
    found = []
    while True:
        grown = (rows.select("itemsets", "amount", "rest", F.posexplode("rest").alias("_at", "_next"))
                 .select(F.concat("itemsets", F.array("_next.item")).alias("itemsets"), (F.col("amount") + F.col("_next.amount")).cast(_MONEY).alias("amount"),
                         F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest")))
        grown = materialize(grown, "revenue-sets")
        reach = F.aggregate("rest", F.col("amount"), lambda s, x: (s + F.greatest(x["amount"], nothing)).cast(_MONEY))
        level = materialize(grown.groupBy("itemsets").agg(F.count(F.lit(1)).alias("freq"), F.sum("amount").cast(_MONEY).alias("revenue"),
                                                          F.sum(F.greatest(reach, nothing)).cast(_MONEY).alias("reach")), "revenue-set-sums")
        found.append(level.where(share("revenue") >= min_share))
        open_sets = level.where(share("reach") >= min_share * (1 - 1e-12)).select("itemsets")
        if open_sets.isEmpty():
            break
        rows = grown.where(F.size("rest") > 0).join(open_sets, "itemsets", "left_semi")
    sets = found[0]
    for level in found[1:]:
        sets = sets.unionByName(level)
    return sets.select("itemsets", "freq", "revenue", share("revenue").alias("revenue_share"))
