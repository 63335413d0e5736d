"""Telling real rules from chance finds: exact p-values, corrected for testing many rules."""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import exact_ratio

_STEP = 4096
#: Smaller p-values count as 0.
_SMALLEST = 1e-300


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def chance_of_overlap(a: int, c: int, j: int, n: int) -> float:
    """The chance that ``c`` of ``n`` baskets, drawn without replacement, hit at least ``j`` of the
    ``a`` baskets with the antecedents (the upper tail of Fisher's exact test)."""
    low, high = max(0, a + c - n), min(a, c)
    if j <= low:
        return 1.0
    # The tail is summed away from the peak, where terms only shrink.
    upper = j > a * c / n
    start, end, step = (j, high, 1) if upper else (j - 1, low, -1)
    total = term = 1.0
    at = start
    while at != end and term > total * 1e-18:
        k = np.arange(at, end, step, dtype=np.float64)[:_STEP]
        ratio = (a - k) * (c - k) / ((k + 1) * (n - a - c + k + 1)) if upper else k * (n - a - c + k) / ((a - k + 1) * (c - k + 1))
        terms = term * np.cumprod(ratio)
        total, term, at = total + float(terms.sum()), float(terms[-1]), at + step * len(k)
    tail = exp(min(_log_choose(a, start) + _log_choose(n - a, c - start) - _log_choose(n, c) + np.log(total), 0.0))
    found = tail if upper else 1.0 - tail
    return found if found >= _SMALLEST else 0.0


def rule_significance(rules: DataFrame, level: float = 0.05) -> DataFrame:
    """``(antecedents, consequents, lift, p_value, q_value, significant)`` of rules with the counts
    ``a``, ``c``, ``j`` and ``n_baskets``.

    ``q_value`` is the share of chance finds to expect among all rules with a p-value as low
    (Benjamini and Hochberg).  Rules are counted by p-value first, so what is ranked in
    one place has a row for each distinct value only.
    """
    @F.arrow_udf("double")
    def p_value(a: pa.Array, c: pa.Array, j: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([chance_of_overlap(min(x, y), max(x, y), both, total)
                         for x, y, both, total in zip(*(column.to_pylist() for column in (a, c, j, n)))], pa.float64())

    counts = rules.select(F.least("a", "c").alias("lo"), F.greatest("a", "c").alias("hi"), "j", "n_baskets").groupBy("lo", "hi", "j", "n_baskets").agg(F.count(F.lit(1)).alias("rules"))
    tested = counts.withColumn("p_value", p_value("lo", "hi", "j", "n_baskets"))
    values = tested.groupBy("p_value").agg(F.sum("rules").alias("rules"))
    ranked = values.withColumns({"place": F.sum("rules").over(Window.orderBy("p_value")), "m": F.sum("rules").over(Window.partitionBy())})
    later = Window.orderBy("p_value").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    corrected = ranked.select("p_value", F.min(F.col("p_value") * F.col("m") / F.col("place")).over(later).alias("q_value"))
    scores = tested.drop("rules").join(corrected, "p_value")
    lift = exact_ratio(F.col("j"), F.col("n_baskets"), F.col("a"), F.col("c"))
    return (rules.withColumns({"lo": F.least("a", "c"), "hi": F.greatest("a", "c")}).join(scores, ["lo", "hi", "j", "n_baskets"])
            .select("antecedents", "consequents", lift.alias("lift"), "p_value", "q_value", (F.col("q_value") <= level).alias("significant")))
