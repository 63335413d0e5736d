"""Frequent itemsets and association rules as DataFrame jobs.

Itemsets are mined level by level (Agrawal and Srikant's Apriori):

* level 1 counts single items per group with a map-side combined aggregate;
* every basket is cut down to its frequent items and identical baskets are
  folded into one weighted row, so later levels scan distinct baskets only;
* level 2 counts the pairs of the distinct baskets;
* level k from 3 on joins the distinct baskets with the candidate k-itemsets on the
  candidate's first item (an equi-join, so no basket is paired with every
  candidate) and keeps the candidates the basket contains.

Candidates come from joining level k-1 with itself on the (k-2)-prefix and
dropping those with an infrequent subset.  Spark broadcasts them when their size
allows; otherwise the join shuffles on (group, first item) and AQE splits hot items.

An optional group key mines independent rule sets (per month, cohort, year)
in the same jobs, each group against its own basket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.items import label
from cartlens.functions.numeric import exact_ratio, round_half_even
from cartlens.operators.pairs import item_pairs
from cartlens.session import materialize

# The twelve interest measures of a rule, in export order.
METRIC_COLUMNS = [
    "antecedent_support", "consequent_support", "support", "confidence", "lift",
    "representativity", "leverage", "conviction", "zhangs_metric", "jaccard",
    "certainty", "kulczynski",
]
# The five headline measures that exported rules round to four places.
ROUNDED_METRICS = ["support", "confidence", "lift", "leverage", "conviction"]

_GROUP = "_group"


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that the next
    round plans from a file scan instead of every earlier round's plan."""
    return materialize(df, "mining-level")


def _grouped(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def _min_support_met(freq: Column, n: Column, min_support: float) -> Column:
    return (freq / n) >= F.lit(float(min_support))


def basket_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of baskets per group, empty baskets included."""
    return baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))


def candidate_itemsets(prev: DataFrame, g: list[str], k: int) -> DataFrame:
    """Candidate k-itemsets from the frequent (k-1)-itemsets of each group, for k of 3 and more."""
    p = prev.select(*g, F.col("itemsets").alias("_x"))
    left = p.select(*g, F.slice("_x", 1, k - 2).alias("_prefix"),
                    F.element_at("_x", k - 1).alias("_a"))
    right = p.select(*g, F.slice("_x", 1, k - 2).alias("_prefix"),
                     F.element_at("_x", k - 1).alias("_b"))
    cands = (left.join(right, g + ["_prefix"]).where(F.col("_a") < F.col("_b"))
             .select(*g, F.concat("_prefix", F.array("_a", "_b")).alias("cand")))
    # Apriori pruning: every (k-1)-subset must itself be frequent.
    drop_one = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                           lambda i: F.filter(F.col("cand"), lambda x, j: j != i))
    subsets = cands.select(*g, "cand", F.explode(drop_one).alias("itemsets"))
    supported = subsets.join(prev.select(*g, "itemsets"), g + ["itemsets"], "left_semi")
    return supported.groupBy(*g, "cand").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") == k).select(*g, "cand")


def frequent_itemsets(baskets: DataFrame, min_support: float, group_cols: Sequence[str] = (),
                      max_length: int | None = None) -> DataFrame:
    """Every itemset whose share of its group's baskets reaches ``min_support``.

    ``baskets`` has the group columns and ``items``, a sorted duplicate-free
    array.  Returns the group columns, ``itemsets`` (sorted by code point),
    ``freq``, ``support``, ``length`` and ``n_baskets``.  No length limit
    unless ``max_length`` is given; the result is then exactly the itemsets up
    to that length.  Each level is checkpointed, and mining ends when the next
    has no candidates.
    """
    if not 0.0 < min_support <= 1.0:
        raise ValueError("min_support must be in (0, 1]")
    b, g = _grouped(baskets.select(*group_cols, "items"), group_cols)
    # The baskets are read three times below (count, level 1, folding); written
    # once, the plan that builds them runs once.
    b = _cut_lineage(b)
    n = basket_counts(b, g)

    singles = (b.select(*g, F.explode("items").alias("item"))
               .groupBy(*g, "item").agg(F.count(F.lit(1)).alias("freq")))
    n = _cut_lineage(n)
    level = _cut_lineage(singles.join(n, g)
                         .where(_min_support_met(F.col("freq"), F.col("n_baskets"), min_support))
                         .select(*g, F.array("item").alias("itemsets"), "freq", "n_baskets"))
    levels = [level]

    # Cut baskets to frequent items and fold identical baskets into weights;
    # a group's frequent items are few (at most mean basket size / min_support).
    keep = level.groupBy(*g).agg(F.collect_list(F.element_at("itemsets", 1)).alias("_keep"))
    tx = _cut_lineage(b.join(keep, g)
                      .select(*g, F.array_sort(F.array_intersect("items", "_keep")).alias("items"))
                      .where(F.size("items") >= 2)
                      .groupBy(*g, "items").agg(F.count(F.lit(1)).alias("weight")))

    k = 2
    while max_length is None or k <= max_length:
        if k == 2:
            # Baskets now hold frequent items only, so their pairs are the candidates.
            counted = (tx.select(*g, "weight", F.inline(item_pairs(F.col("items"))))
                       .groupBy(*g, F.array("item_a", "item_b").alias("cand")).agg(F.sum("weight").alias("freq")))
        else:
            cands = _cut_lineage(candidate_itemsets(level, g, k))
            if cands.isEmpty():
                break
            starts = (tx.where(F.size("items") >= k)
                      .select(*g, "items", "weight",
                              F.explode(F.slice("items", 1, F.size("items") - k + 1)).alias("_first")))
            counted = (starts.join(cands.withColumn("_first", F.element_at("cand", 1)), g + ["_first"])
                       .where(F.size(F.array_except("cand", "items")) == 0)
                       .groupBy(*g, "cand").agg(F.sum("weight").alias("freq")))
        level = _cut_lineage(counted.join(n, g)
                             .where(_min_support_met(F.col("freq"), F.col("n_baskets"), min_support))
                             .select(*g, F.col("cand").alias("itemsets"), "freq", "n_baskets"))
        levels.append(level)
        k += 1

    result = levels[0]
    for extra in levels[1:]:
        result = result.unionByName(extra)
    out = result.select(*g, "itemsets", F.col("freq").cast("long").alias("freq"),
                        (F.col("freq") / F.col("n_baskets")).alias("support"),
                        F.size("itemsets").alias("length"),
                        F.col("n_baskets").cast("long").alias("n_baskets"))
    return out if group_cols else out.drop(_GROUP)


def association_rules(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every split of a frequent itemset into non-empty antecedents and consequents.

    A k-itemset gives 2^k - 2 rules; both sides may hold several items.  The
    counts ``a`` and ``c`` of the sides come from equi-joins with the itemsets
    themselves (every subset of a frequent itemset is frequent).
    """
    g = list(group_cols)
    mask = F.col("_mask")
    splits = (itemsets.where(F.col("length") >= 2)
              .select(*g, "itemsets", F.col("freq").alias("j"), "n_baskets",
                      F.explode(F.sequence(F.lit(1).cast("long"),
                                           F.pow(F.lit(2.0), F.col("length")).cast("long") - 2))
                      .alias("_mask")))
    sides = splits.select(
        *g,
        F.filter("itemsets", lambda x, i: mask.bitwiseAND(F.pow(F.lit(2.0), i).cast("long")) != 0).alias("antecedents"),
        F.filter("itemsets", lambda x, i: mask.bitwiseAND(F.pow(F.lit(2.0), i).cast("long")) == 0).alias("consequents"),
        "j", "n_baskets")
    # The side counts are looked up in the itemsets; AQE broadcasts them when
    # their measured size is small and shuffles otherwise.
    counts = itemsets.select(*g, "itemsets", "freq")
    with_a = sides.join(counts.select(*g, F.col("itemsets").alias("antecedents"),
                                      F.col("freq").alias("a")), g + ["antecedents"])
    with_c = with_a.join(counts.select(*g, F.col("itemsets").alias("consequents"),
                                       F.col("freq").alias("c")), g + ["consequents"])
    return with_c.select(*g, "antecedents", "consequents",
                         F.col("a").cast("long").alias("a"), F.col("c").cast("long").alias("c"),
                         F.col("j").cast("long").alias("j"),
                         F.col("n_baskets").cast("long").alias("n_baskets"))


def metric_columns(a: Column, c: Column, j: Column, n: Column) -> dict[str, Column]:
    """The twelve interest measures from the counts of A, C, both, and all baskets."""
    ad, cd, jd, nd = (x.cast("double") for x in (a, c, j, n))
    s_a, s_c, s = ad / nd, cd / nd, jd / nd
    confidence = jd / ad
    leverage = s - s_a * s_c
    zhang_den = F.greatest(s * (1 - s_a), s_a * (s_c - s))
    return {
        "antecedent_support": s_a,
        "consequent_support": s_c,
        "support": s,
        "confidence": confidence,
        "lift": exact_ratio(j, n, a, c),
        "representativity": F.lit(1.0),
        "leverage": leverage,
        "conviction": F.when(j == a, F.lit(float("inf"))).otherwise((1 - s_c) / (1 - confidence)),
        "zhangs_metric": F.when(zhang_den == 0, F.lit(0.0)).otherwise(leverage / zhang_den),
        "jaccard": jd / (ad + cd - jd),
        "certainty": F.when(c == n, F.lit(0.0)).otherwise((confidence - s_c) / (1 - s_c)),
        "kulczynski": (jd / ad + jd / cd) / 2,
    }


def rule_metrics(rules: DataFrame, group_cols: Sequence[str] = (), keep_counts: bool = False) -> DataFrame:
    """Score rules ``(antecedents, consequents, a, c, j, n_baskets)`` with the twelve measures."""
    metrics = metric_columns(F.col("a"), F.col("c"), F.col("j"), F.col("n_baskets"))
    extra = ["a", "c", "j", "n_baskets"] if keep_counts else []
    return rules.select(*group_cols, "antecedents", "consequents", *extra,
                        *[expr.alias(name) for name, expr in metrics.items()])


def prune_rules(scored: DataFrame, metric: str = "lift", min_threshold: float = 1.0) -> DataFrame:
    """Keep rules whose ``metric`` reaches ``min_threshold`` (inclusive, unrounded)."""
    if metric not in METRIC_COLUMNS:
        raise ValueError(f"metric must be one of {METRIC_COLUMNS}, got {metric!r}")
    return scored.where(F.col(metric) >= F.lit(float(min_threshold)))


def rule_order(prefix: Sequence[Column] = ()) -> list[Column]:
    """Rule order: lift desc, confidence desc, antecedent label, consequent label."""
    return [*prefix, F.col("lift").desc(), F.col("confidence").desc(),
            label(F.col("antecedents")).asc(), label(F.col("consequents")).asc()]


def threshold_rules(scored: DataFrame, min_confidence: float = 0.3, min_lift: float = 1.0) -> DataFrame:
    return scored.where((F.col("confidence") >= F.lit(float(min_confidence)))
                        & (F.col("lift") >= F.lit(float(min_lift))))


def top_rules(scored: DataFrame, min_confidence: float = 0.3, min_lift: float = 1.0,
              max_rules: int | None = 50) -> DataFrame:
    """The first ``max_rules`` rules in rule order meeting both thresholds, ranked from 1.

    The limit is planned as a global top-k (each partition keeps its own best
    ``max_rules`` before one merge), so no full sort of the rules runs.
    ``max_rules=None`` keeps every passing rule.
    """
    kept = threshold_rules(scored, min_confidence, min_lift)
    order = rule_order()
    if max_rules is not None:
        kept = kept.orderBy(*order).limit(max_rules)
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in kept.columns])


def top_rules_per_group(scored: DataFrame, group_cols: Sequence[str], min_confidence: float = 0.3,
                        min_lift: float = 1.0, max_rules: int = 50) -> DataFrame:
    """``top_rules`` within each group; Spark plans the limit as a per-group top-k."""
    kept = threshold_rules(scored, min_confidence, min_lift)
    w = Window.partitionBy(*group_cols).orderBy(*rule_order())
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= max_rules)


def format_rules(rules: DataFrame, places: int = 4) -> DataFrame:
    """Readable rules: sides as sorted labels joined by ', ', five headline
    metrics rounded half to even; other columns unchanged."""
    out = rules.withColumns({"antecedents": label(F.col("antecedents")),
                             "consequents": label(F.col("consequents"))})
    present = [m for m in ROUNDED_METRICS if m in rules.columns]
    return out.withColumns({m: round_half_even(F.col(m), places) for m in present})
