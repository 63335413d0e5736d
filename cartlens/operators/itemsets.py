"""Analytics over frequent itemsets: borders, closure, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _immediate_subsets(itemsets: DataFrame) -> DataFrame:
    """Each itemset of length >= 2 with every subset that drops one item."""
    drop_one = F.transform(F.sequence(F.lit(0), F.col("length") - 1),
                           lambda i: F.filter(F.col("itemsets"), lambda x, j: j != i))
    return (itemsets.where(F.col("length") >= 2)
            .select(F.col("freq").alias("super_freq"), F.explode(drop_one).alias("itemsets")))


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets with no frequent proper superset.  Frequent itemsets are closed
    under subsets, so checking supersets one item longer suffices."""
    covered = _immediate_subsets(itemsets).select("itemsets")
    return itemsets.join(covered, "itemsets", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets with no proper superset of equal count.  An equal-count superset
    implies an equal-count superset one item longer, so again one level suffices."""
    same = _immediate_subsets(itemsets).select("itemsets", F.col("super_freq").alias("freq"))
    return itemsets.join(same, ["itemsets", "freq"], "left_anti")


def itemset_size_counts(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("length").agg(F.count(F.lit(1)).alias("itemsets")).orderBy("length")


def support_histogram(spark: SparkSession, itemsets: DataFrame, bins: int = 20) -> DataFrame:
    """Itemsets per equal-width support bin from the lowest to the highest
    support; the last bin is closed and empty bins are kept.  With a single
    support value the range is that value +- 0.5 and everything lands in the
    middle bin."""
    stats = itemsets.agg(F.min("freq").alias("fmin"), F.max("freq").alias("fmax"),
                         F.min("support").alias("lo"), F.max("support").alias("hi")).first()
    schema = "bin int, bin_start double, bin_end double, itemsets bigint"
    if stats is None or stats["fmin"] is None:
        return spark.createDataFrame([], schema)
    fmin, fmax, lo, hi = stats["fmin"], stats["fmax"], stats["lo"], stats["hi"]
    if fmax == fmin:
        start, width = lo - 0.5, 1.0 / bins
        bin_of = F.lit(bins // 2)
    else:
        start, width = lo, (hi - lo) / bins
        bin_of = F.least(F.lit(bins - 1),
                         F.floor(F.lit(bins) * (F.col("freq") - F.lit(fmin)) / F.lit(fmax - fmin)).cast("int"))
    counts = itemsets.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("itemsets"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(start) + F.col("bin") * F.lit(width)).alias("bin_start"),
                    (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
                    F.coalesce(F.col("itemsets"), F.lit(0)).cast("long").alias("itemsets"))
            .orderBy("bin"))
