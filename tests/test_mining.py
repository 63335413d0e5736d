"""Level-wise mining against brute-force enumeration on baskets built here."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from cartlens.operators import itemsets as itemset_ops
from cartlens.operators import mining
from cartlens.operators.baskets import basket_items

ITEMS = ["Bakery", "Dairy", "Pantry", "Snacks", "Tea, Herbal", "Éclairs"]


def _random_baskets(seed: int, n: int) -> list[list[str]]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.choice([0, 1, 2, 3, 4, 6])
        out.append(sorted(set(rnd.sample(ITEMS, k))))
    # A hot basket content repeated many times, as in skewed data.
    out.extend([["Bakery", "Dairy", "Pantry"]] * 40)
    return out


def _brute_itemsets(baskets: list[list[str]], min_support: float) -> dict[tuple, int]:
    n = len(baskets)
    found = {}
    universe = sorted({i for b in baskets for i in b})
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq / n >= min_support:
                found[combo] = freq
    return found


def _frame(spark, baskets):
    return spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "order_id long, items array<string>")


@pytest.mark.parametrize("seed,min_support", [(1, 0.05), (2, 0.1), (3, 0.2)])
def test_frequent_itemsets_equal_brute_force(spark, seed, min_support):
    baskets = _random_baskets(seed, 120)
    got = mining.frequent_itemsets(_frame(spark, baskets), min_support).collect()
    want = _brute_itemsets(baskets, min_support)
    assert {tuple(r.itemsets): r.freq for r in got} == want
    for r in got:
        assert r.n_baskets == len(baskets)
        assert r.length == len(r.itemsets)
        assert math.isclose(r.support, r.freq / len(baskets))


def test_frequent_itemsets_by_group_use_group_counts(spark):
    rows = [("a", 1, ["X", "Y"]), ("a", 2, ["X"]), ("b", 3, ["Y"]), ("b", 4, ["Y", "Z"]), ("b", 5, ["Z"])]
    df = spark.createDataFrame(rows, "g string, order_id long, items array<string>")
    got = {(r.g, tuple(r.itemsets)): (r.freq, r.n_baskets)
           for r in mining.frequent_itemsets(df, 0.5, ["g"]).collect()}
    assert got == {("a", ("X",)): (2, 2), ("a", ("X", "Y")): (1, 2), ("a", ("Y",)): (1, 2),
                   ("b", ("Y",)): (2, 3), ("b", ("Z",)): (2, 3)}


def test_rules_and_metrics_equal_brute_force(spark):
    baskets = _random_baskets(7, 150)
    n = len(baskets)
    freq = _brute_itemsets(baskets, 0.1)
    found = mining.frequent_itemsets(_frame(spark, baskets), 0.1)
    scored = mining.rule_metrics(mining.association_rules(found)).collect()
    want = {}
    for items, j in freq.items():
        for r in range(1, len(items)):
            for ante in itertools.combinations(items, r):
                cons = tuple(x for x in items if x not in ante)
                want[(ante, cons)] = (freq[ante], freq[cons], j)
    assert {(tuple(r.antecedents), tuple(r.consequents)) for r in scored} == set(want)
    for r in scored:
        a, c, j = want[(tuple(r.antecedents), tuple(r.consequents))]
        assert math.isclose(r.support, j / n)
        assert math.isclose(r.confidence, j / a)
        assert math.isclose(r.lift, (j / n) / ((a / n) * (c / n)))
        assert math.isclose(r.leverage, j / n - (a / n) * (c / n), abs_tol=1e-12)
        assert math.isclose(r.jaccard, j / (a + c - j))
        assert math.isclose(r.kulczynski, (j / a + j / c) / 2)
        if j == a:
            assert math.isinf(r.conviction)
        else:
            assert math.isclose(r.conviction, (1 - c / n) / (1 - j / a))


def test_top_rules_order_and_limit(spark):
    baskets = _random_baskets(11, 200)
    found = mining.frequent_itemsets(_frame(spark, baskets), 0.05)
    scored = mining.rule_metrics(mining.association_rules(found))
    every = mining.top_rules(scored, 0.3, 1.0, None).orderBy("rank").collect()
    top = mining.top_rules(scored, 0.3, 1.0, 5).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, min(5, len(every)) + 1))
    assert [tuple(r) for r in top] == [tuple(r) for r in every[:5]]
    keys = [(-r.lift, -r.confidence, ", ".join(r.antecedents), ", ".join(r.consequents)) for r in every]
    assert keys == sorted(keys)
    assert all(r.confidence >= 0.3 and r.lift >= 1.0 for r in every)


def test_maximal_and_closed_itemsets(spark):
    baskets = _random_baskets(5, 100)
    freq = _brute_itemsets(baskets, 0.1)
    found = mining.frequent_itemsets(_frame(spark, baskets), 0.1)
    maximal = {tuple(r.itemsets) for r in itemset_ops.maximal_itemsets(found).collect()}
    closed = {tuple(r.itemsets) for r in itemset_ops.closed_itemsets(found).collect()}
    want_max = {s for s in freq if not any(set(s) < set(t) for t in freq)}
    want_closed = {s for s in freq if not any(set(s) < set(t) and freq[t] == freq[s] for t in freq)}
    assert maximal == want_max
    assert closed == want_closed
    sizes = {r.length: r.itemsets for r in itemset_ops.itemset_size_counts(found).collect()}
    assert sizes == {k: sum(1 for s in freq if len(s) == k) for k in {len(s) for s in freq}}


def test_basket_items_nets_returns_and_drops_nulls(spark):
    # Made-up order lines: a return cancels a purchase, nulls are dropped.
    lines = spark.createDataFrame(
        [(1, "Dairy", 2), (1, "Dairy", -2), (1, "Bakery", 1), (1, None, 3), (None, "Snacks", 1),
         (2, "Tea, Herbal", 1), (2, "Tea, Herbal", 1), (3, "Pantry", -1)],
        "order_id long, product_category string, quantity long")
    got = {r.order_id: list(r.items) for r in basket_items(lines, "order_id", "product_category").collect()}
    assert got == {1: ["Bakery"], 2: ["Tea, Herbal"], 3: []}


def test_min_support_is_validated(spark):
    with pytest.raises(ValueError):
        mining.frequent_itemsets(_frame(spark, [["A"]]), 0.0)


def test_sessions_split_hot_entities_over_buckets(spark):
    from cartlens.operators.baskets import sessions
    import datetime as dt
    base = dt.datetime(2024, 5, 1, 0, 0)
    # One hot entity with clicks every 20 minutes for a day (one long session
    # across all hour buckets), then a gap, plus a second entity.
    times = [base + dt.timedelta(minutes=20 * i) for i in range(72)]
    times += [times[-1] + dt.timedelta(minutes=31), times[-1] + dt.timedelta(minutes=95)]
    rows = [("hot", i, t) for i, t in enumerate(times)] + [("cold", 100, base), ("cold", 101, None)]
    df = spark.createDataFrame(rows, "entity string, event_id long, ts timestamp_ntz")
    got = {r.event_id: r.session_start for r in sessions(df, "entity", "ts", 30, ["event_id"]).collect()}
    # Brute force: walk each entity's rows in time order.
    want = {}
    for entity in ("hot", "cold"):
        mine = sorted((r for r in rows if r[0] == entity and r[2] is not None), key=lambda r: (r[2], r[1]))
        start, prev = None, None
        for _, eid, t in mine:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                start = t
            want[eid] = start
            prev = t
    want[101] = None
    assert got == want
    assert len({got[i] for i in range(72)}) == 1
