"""Threshold sweeps, lift intervals, the backtest and rule publishing against
plain Python on baskets built here."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import time

import numpy as np
import pytest
from cartlens.plans.publishing import publish_rules
from cartlens.sources.rules_csv import read_rules_csv

ITEMS = ["Bakery", "Dairy", "Pantry", "Snacks", "Tea, Herbal"]


def _baskets(seed: int, n: int) -> list[list[str]]:
    rnd = random.Random(seed)
    found = [sorted(rnd.sample(ITEMS, rnd.choice([0, 1, 2, 3, 4]))) for _ in range(n)]
    return found + [["Bakery", "Dairy"]] * (n // 4)


def _frame(spark, baskets):
    return spark.createDataFrame([(b,) for b in baskets], "items array<string>")


def _count(baskets, items) -> int:
    return sum(set(items) <= set(b) for b in baskets)


def test_publishing_reports_changes_and_quarantines_unknown_products(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    lines = [(i * 2 + k, i, 1 + k, 1, "misspelt", t) for i in range(6) for k in range(2)]
    lines += [(100 + i, 50 + i, 3, 1, "Snacks", t) for i in range(4)] + [(200, 60, 99, 1, "Lost", t)]
    schema = "line_id long, order_id long, product_id long, quantity long, product_category string, ingested_at timestamp"
    catalogue = spark.createDataFrame([(1, "Bakery"), (2, "Dairy"), (3, "Snacks")], "product_id long, product_category string")
    exports = spark.createDataFrame(
        [(1, "old", t, "Snacks", "Dairy", 9.0), (2, "new", dt.datetime(2024, 2, 1), "Bakery", "Dairy", 1.5),
         (3, "new", dt.datetime(2024, 2, 1), " Bakery ", "Dairy", 1.6), (4, "new", dt.datetime(2024, 2, 1), "Snacks", "Bakery", 1.1)],
        "export_id long, run_label string, exported_at timestamp, antecedents string, consequents string, lift double")
    exports = exports.selectExpr("*", "0.1D support", "0.5D confidence", "0.0D leverage", "1.0D conviction")
    want = {("Bakery", "Dairy"): (1.6667, 1.6, "kept"), ("Dairy", "Bakery"): (1.6667, None, "new"), ("Snacks", "Bakery"): (None, 1.1, "dropped")}
    for name, rows in (("once", lines), ("twice", lines + lines)):
        out, quarantine = os.path.join(tmp_path, name, "rules"), os.path.join(tmp_path, name, "quarantine")
        got = publish_rules(spark.createDataFrame(rows, schema), catalogue, exports, out, quarantine).collect()
        assert {(r.antecedents[0], r.consequents[0]): (r.lift, r.previous_lift, r.status) for r in got} == want
        assert [r.line_id for r in spark.read.parquet(quarantine).collect()] == [200]
        assert read_rules_csv(spark, out).count() == 2
