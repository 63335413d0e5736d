"""Rule-based recommendation for whole tables of baskets.

A rule fires on a basket when its antecedents are a subset of the basket.
Catalyst cannot derive an equi-key from a subset test, so the join supplies
one: each basket item is paired only with rules whose *first* antecedent item
it is, and the subset test then runs on those pairs.  Every (basket, rule)
pair is met at most once.  Spark broadcasts the rules if their size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.items import clean_item_set, label, rule_text
from cartlens.functions.numeric import round_half_even

def matchable_rules(rules: DataFrame, round_metrics: bool = True, places: int = 4,
                    extra_cols: Sequence[str] = ()) -> DataFrame:
    """Rules ready for matching: sorted item arrays, labels and the three
    ranking metrics (rounded half to even when ``round_metrics``)."""
    metric = (lambda c: round_half_even(F.col(c), places)) if round_metrics else F.col
    return rules.select(
        *extra_cols, "antecedents", "consequents",
        label(F.col("antecedents")).alias("antecedent_label"),
        label(F.col("consequents")).alias("consequent_label"),
        metric("lift").alias("lift"), metric("confidence").alias("confidence"),
        metric("support").alias("support"))


def rule_matches(baskets: DataFrame, rules: DataFrame, id_cols: Sequence[str],
                 join_cols: Sequence[str] = ()) -> DataFrame:
    """Every firing rule on every basket, one row per consequent item not held.

    ``baskets``: id columns, optional ``join_cols`` (e.g. the item level) and
    ``items``.  ``rules``: output of ``matchable_rules`` with the same
    ``join_cols``.  Null elements are ignored and repeated items count once.
    A rule without antecedents fires on every basket that holds an item.
    """
    ids, on = list(id_cols), list(join_cols)
    held = baskets.select(*ids, *on, clean_item_set(F.col("items")).alias("items"))
    # No item is an empty text, so that key stands for "no antecedent".
    starts = (held.where(F.size("items") > 0)
              .select(*ids, *on, "items", F.explode(F.concat(F.array(F.lit("")), "items")).alias("_first")))
    keyed = rules.withColumn("_first", F.coalesce(F.get("antecedents", F.lit(0)), F.lit("")))
    fired = (starts.join(keyed, on + ["_first"])
             .where(F.size(F.array_except("antecedents", "items")) == 0))
    return fired.select(*ids, *on, "antecedent_label", "consequent_label",
                        F.explode(F.array_except("consequents", "items")).alias("recommended_item"),
                        "lift", "confidence", "support")


def rank_recommendations(matches: DataFrame, id_cols: Sequence[str], top_k: int = 5) -> DataFrame:
    """Keep each offered item's first rule in rule order, then rank items by
    lift desc, confidence desc, item; keep ranks 1..top_k."""
    ids = list(id_cols)
    order_key = F.struct((-F.col("lift")).alias("l"), (-F.col("confidence")).alias("c"),
                         F.col("antecedent_label").alias("a"), F.col("consequent_label").alias("b"))
    best = (matches.groupBy(*ids, "recommended_item")
            .agg(F.min_by(F.struct("lift", "confidence", "support", "antecedent_label", "consequent_label"),
                          order_key).alias("_r"))
            .select(*ids, "recommended_item", "_r.*"))
    w = Window.partitionBy(*ids).orderBy(F.col("lift").desc(), F.col("confidence").desc(),
                                         F.col("recommended_item"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_k)
    return ranked.select(*ids, "rank", "recommended_item", "lift", "confidence", "support",
                         rule_text(F.col("antecedent_label"), F.col("consequent_label")).alias("rule"))


def recommend(baskets: DataFrame, rules: DataFrame, id_cols: Sequence[str], top_k: int = 5,
              join_cols: Sequence[str] = (), keep_unmatched: bool = True) -> DataFrame:
    """Top-k recommendations per basket.  With ``keep_unmatched`` every basket
    appears; one without a recommendation gets one row of nulls."""
    ids = list(id_cols)
    matches = rule_matches(baskets, rules, ids, join_cols)
    ranked = rank_recommendations(matches, ids, top_k)
    if not keep_unmatched:
        return ranked
    every = baskets.select(*ids, *join_cols)
    return every.join(ranked, ids, "left")
