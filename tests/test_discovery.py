"""Sequences, revenue sets, significance, similar products, communities and rolling
counts against plain Python on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import comb

import pytest

from cartlens.operators import mining, sequences
from cartlens.operators.approx import daily_sketches, rolling_distinct
from cartlens.operators.communities import communities
from cartlens.operators.revenue_sets import basket_revenue, high_revenue_itemsets
from cartlens.operators.sequences import frequent_sequences
from cartlens.operators.significance import chance_of_overlap, rule_significance

ITEMS = ["Bakery", "Dairy", "Pantry", "Tea, Herbal"]


def _follows(history, sequence) -> bool:
    left = iter(history)
    return all(any(wanted <= basket for basket in left) for wanted in sequence)


def test_sequences_equal_brute_force(spark):
    rnd = random.Random(11)
    histories, rows, order_id = defaultdict(list), [], 0
    for user in range(14):
        for day in sorted(rnd.choices(range(400), k=rnd.choice([1, 2, 3, 6]) if user else 60)):
            order_id += 1
            basket = sorted(rnd.sample(ITEMS, rnd.choice([0, 1, 2, 3])))
            histories[user].append(set(basket))
            rows.append((user, dt.datetime(2023, 1, 1) + dt.timedelta(days=day), order_id, basket))
    rnd.shuffle(rows)
    got = frequent_sequences(spark.createDataFrame(rows, "user_id long, order_timestamp timestamp_ntz, order_id long, items array<string>"), 0.3).collect()
    sets = [s for k in range(1, 4) for s in itertools.combinations(ITEMS, k)]
    want, level = {}, [()]
    while level:
        grown = [(*p, s) for p in level for s in sets]
        counts = {p: sum(_follows(h, [set(s) for s in p]) for h in histories.values()) for p in grown}
        level = [p for p in grown if counts[p] / 14 >= 0.3]
        want |= {p: counts[p] for p in level}
    assert max(map(len, want)) > 2
    assert {tuple(map(tuple, r.sequence)): r.customers for r in got} == want
    assert all(r.support == r.customers / 14 for r in got) and len(got) == len(want)


def test_sequences_write_no_more_rows_than_orders_hold_sets(spark, monkeypatch):
    written = []

    def counted(df, job, write=sequences.materialize):
        rows = write(df, job)
        written.append(rows.count())
        return rows

    monkeypatch.setattr(sequences, "materialize", counted)
    rows = [(user, dt.datetime(2023, 1, day), 10 * user + day, ITEMS[:3]) for user in range(40) for day in (1, 2, 3)]
    found = frequent_sequences(spark.createDataFrame(rows, "user_id long, order_timestamp timestamp_ntz, order_id long, items array<string>"), 0.5)
    assert found.where("customers = 40").count() == found.count() == 7 + 7 ** 2 + 7 ** 3
    assert max(written) <= len(rows) * 7


def test_revenue_sets_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for order in range(60):
        for item in rnd.sample(ITEMS, rnd.choice([1, 2, 3, 4])):
            rows.append((order, item, rnd.choice([1, 1, 2]), rnd.choice([None, Decimal("0.5"), Decimal("-2"), Decimal("3.25"), Decimal("40")])))
            if rnd.random() < 0.15:
                rows.append((order, item, -1, Decimal("9.9999")))
    lines = spark.createDataFrame(rows, "order_id long, product_category string, quantity long, item_price decimal(18,4)")
    got = high_revenue_itemsets(basket_revenue(lines), 0.2).collect()
    net, amount = Counter(), Counter()
    for order, item, n, price in rows:
        net[order, item] += n
        amount[order, item] += n * (price or 0)
    baskets = [{i: amount[o, i] for i in ITEMS if net[o, i] > 0} for o in range(60)]
    total = sum(sum(b.values()) for b in baskets)
    want = {}
    for k in range(1, 5):
        for s in itertools.combinations(ITEMS, k):
            held = [sum(b[i] for i in s) for b in baskets if set(s) <= set(b)]
            if held and sum(held) / total >= Decimal("0.2"):
                want[s] = (len(held), sum(held))
    assert {tuple(r.itemsets): (r.freq, r.revenue) for r in got} == want
    assert any(all((i,) not in want for i in s) for s in want) or len(want) > 4
    assert high_revenue_itemsets(basket_revenue(lines.where("item_price < 0")), 0.2).count() == 0


def test_chance_of_overlap_is_exact():
    for n, a, c in [(20, 7, 9), (50, 50, 3), (60, 30, 45), (9, 1, 1), (400, 80, 120)]:
        for j in range(min(a, c) + 1):
            exact = Fraction(sum(comb(a, k) * comb(n - a, c - k) for k in range(j, min(a, c) + 1)), comb(n, c))
            assert chance_of_overlap(a, c, j, n) == pytest.approx(float(exact), rel=1e-9)
    assert chance_of_overlap(50_000, 50_000, 50_000, 10**6) == 0.0


def test_independent_items_give_hardly_any_rule(spark):
    rnd = random.Random(8)
    items = [f"i{k}" for k in range(9)]
    chance = [(sorted(i for i in items if rnd.random() < 0.3),) for _ in range(2000)]
    linked = [(sorted({*b, "i1"} if "i0" in b else b),) for b, in chance]
    for baskets, least, most in ((chance, 0, 0.02), (linked, 0.05, 1)):
        sets = mining.frequent_itemsets(spark.createDataFrame(baskets, "items array<string>"), 0.02)
        rules = rule_significance(mining.association_rules(sets)).collect()
        found = {(tuple(r.antecedents), tuple(r.consequents)): r for r in rules}
        assert least <= sum(r.significant for r in rules) / len(rules) <= most
        assert all((r.p_value, r.q_value) == (found[c, a].p_value, found[c, a].q_value) for (a, c), r in found.items())
        ordered = sorted(r.p_value for r in rules)
        for r in rules[:50]:
            assert r.q_value == pytest.approx(min(p * len(rules) / (k + 1) for k, p in enumerate(ordered) if p >= r.p_value))
    assert found[("i0",), ("i1",)].significant


def _modularity(edges, group) -> float:
    total = sum(w for _, _, w in edges)
    inside, degree = Counter(), Counter()
    for a, b, w in edges:
        inside[group[a]] += w * (group[a] == group[b])
        degree[group[a]] += w
        degree[group[b]] += w
    return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)


def test_communities_find_planted_groups(spark):
    rnd = random.Random(7)
    edges = [(a, b, rnd.randint(4, 9) if a % 4 == b % 4 else 1) for a, b in itertools.combinations(range(40), 2) if a % 4 == b % 4 or rnd.random() < 0.3]
    nodes = spark.createDataFrame([(i,) for i in range(42)], "item long")  # two have no links
    one, mixed = (nodes.selectExpr("item", f"cast({group} as string) as community") for group in ("if(item < 40, 0, item)", "item % 7"))
    rows = communities(nodes, spark.createDataFrame(edges, "src long, dst long, weight long"), [one, mixed]).collect()
    group = {r.item: r.community for r in rows}
    assert len(rows) == 42 and {r.modularity for r in rows} == {rows[0].modularity}
    assert rows[0].modularity == pytest.approx(_modularity(edges, group))
    assert rows[0].modularity >= _modularity(edges, {i: i % 4 for i in range(40)}) - 0.02 > _modularity(edges, {i: i % 7 for i in range(40)})
    assert all(r.community == min(i for i, g in group.items() if g == r.community) for r in rows)
    alone = communities(nodes, spark.createDataFrame([], "src long, dst long, weight long"), [one]).collect()
    assert len(alone) == 42 and {r.modularity for r in alone} == {0.0}


def test_rolling_counts_stay_within_the_error(spark):
    rnd = random.Random(2)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=5) for d in range(80) if d % 9]
    rows = [(rnd.choice(days), rnd.choice([None, *range(3000)])) for _ in range(20000)]
    stored = daily_sketches(spark.createDataFrame(rows * 2, "at timestamp_ntz, user_id long"), "at", "user_id")
    got = {r.day: r.est for r in rolling_distinct(stored, 28).collect()}
    assert set(got) == {d.date() for d in days}
    for day, est in got.items():
        exact = len({u for t, u in rows if u is not None and 0 <= (day - t.date()).days < 28})
        assert est == pytest.approx(exact, rel=0.05)
