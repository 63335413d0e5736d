"""Operators checked against brute force, exact round trips and small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np

from cartlens.operators import graph, mining, pairs, recommend, versions
from cartlens.sources import feed, rules_csv

HEADER = ("order_id,user_id,product_id,product_name,product_category,quantity,item_price,"
          "order_timestamp,days_since_last_order,is_reorder")


def test_parse_feed_keeps_valid_lines_and_quarantines_the_rest(spark):
    # Made-up export lines, several deliberately broken.
    lines = [
        ("a.csv", 1, "﻿" + HEADER),
        ("a.csv", 2, '1,10,100,"Tote Bag, Jute",Bags,2,3.5000,2024-01-02 10:00:00,7,True'),
        ("a.csv", 3, "   "),
        ("a.csv", 4, "2,10,101,Mug,Kitchen,1,2.0,2024-01-03 11:00:00,,False"),
        ("a.csv", 5, "3,10,102,Mug,Kitchen,one,2.0,2024-01-03 11:00:00,1,False"),
        ("a.csv", 6, "4,10,103,Mug,Kitchen,1,2.0"),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, '5,11,104,"Say ""hi"" card",Cards,1,1.25,2024-02-01T09:30:00,3,false'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    good, bad = feed.split_parsed(feed.parse_lines(df))
    rows = {(r.file_name, r.line_no): r for r in good.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    assert rows[("a.csv", 2)].product_name == "Tote Bag, Jute"
    assert rows[("a.csv", 2)].is_reorder is True
    assert rows[("a.csv", 4)].days_since_last_order is None
    assert rows[("b.csv", 2)].product_name == 'Say "hi" card'
    assert rows[("b.csv", 2)].order_timestamp == dt.datetime(2024, 2, 1, 9, 30)
    assert {(r.file_name, r.line_no) for r in bad.collect()} == {("a.csv", 5), ("a.csv", 6)}
    assert all(r.reason for r in bad.collect())


def test_rules_csv_round_trip(spark, tmp_path):
    baskets = spark.createDataFrame(
        [(i, b) for i, b in enumerate([["A, B", "C"], ["A, B", "C"], ["C", 'D "x"'], ["A, B"], ["C", 'D "x"']])],
        "order_id long, items array<string>")
    found = mining.frequent_itemsets(baskets, 0.2)
    top = mining.top_rules(mining.rule_metrics(mining.association_rules(found)), 0.0, 0.0, 50)
    formatted = mining.format_rules(top)
    path = str(tmp_path / "rules")
    rules_csv.write_rules_csv(formatted, path)
    rules_csv.write_rules_csv(formatted, path)
    back = rules_csv.read_rules_csv(spark, path).collect()
    want = formatted.orderBy("rank").drop("rank").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in want]


def test_latest_version_keeps_newest_row_per_key(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, 5, t[0]), (1, 7, t[2]), (1, 6, t[1]), (2, 1, t[0]), (2, 1, t[0]), (3, None, t[1])]
    df = spark.createDataFrame(rows, "line_id long, quantity long, ingested_at timestamp")
    got = {r.line_id: r.quantity for r in versions.latest_version(df).collect()}
    assert got == {1: 7, 2: 1, 3: None}


def test_pair_cooccurrence_equals_brute_force(spark):
    rnd = random.Random(3)
    names = ["Bakery", "Dairy", "Pantry", "Snacks", "Zebra", "Ärger"]
    baskets = [sorted(set(rnd.sample(names, rnd.randint(0, 5)))) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(baskets)), "order_id long, items array<string>")
    got = {(r.item_a, r.item_b): r for r in pairs.pair_cooccurrence(df, len(baskets)).collect()}
    count = {x: sum(x in b for b in baskets) for x in names}
    want = {}
    for b in baskets:
        for a, c in itertools.combinations(sorted(b), 2):
            want[(a, c)] = want.get((a, c), 0) + 1
    assert {k: r.pair_count for k, r in got.items()} == want
    for (a, c), r in got.items():
        assert math.isclose(r.lift, r.pair_count * len(baskets) / (count[a] * count[c]))


def test_recommendations_equal_brute_force(spark):
    rules = [(["A"], ["B"], 2.0, 0.5, 0.1), (["A", "C"], ["D", "B"], 3.0, 0.6, 0.1),
             (["C"], ["E"], 2.0, 0.7, 0.2), (["X"], ["Y"], 9.0, 0.9, 0.1), (["C"], ["D"], 1.5, 0.4, 0.1)]
    rules_df = spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, "
                                            "lift double, confidence double, support double")
    carts = [(1, ["A", "C", None, "A"]), (2, ["B"]), (3, []), (4, ["C"])]
    carts_df = spark.createDataFrame(carts, "cart_id long, items array<string>")
    out = recommend.recommend(carts_df, recommend.matchable_rules(rules_df), ["cart_id"], top_k=2).collect()
    got = {}
    for r in out:
        got.setdefault(r.cart_id, []).append((r.rank, r.recommended_item))
    want = {}
    for cid, items in carts:
        held = {i for i in items if i is not None}
        best = {}
        for ante, cons, lift, conf, _ in rules:
            if set(ante) <= held:
                for item in cons:
                    if item not in held:
                        best[item] = max(best.get(item, (0, 0)), (lift, conf))
        ranked = sorted(best, key=lambda i: (-best[i][0], -best[i][1], i))[:2]
        want[cid] = [(k + 1, i) for k, i in enumerate(ranked)] or [(None, None)]
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in want.items()}


def test_connected_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    nodes = sorted({x for e in edges for x in e} | {"g"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, d in edges:
        ra, rb = find(s), find(d)
        parent[max(ra, rb)] = min(ra, rb)
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "item string")
    got = {r.item: (r.component, r.component_size) for r in graph.connected_components(nodes_df, edges_df).collect()}
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    want = {n: (comp[n], sum(1 for m in nodes if comp[m] == comp[n])) for n in nodes}
    assert got == want


def test_weighted_pagerank_equals_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[d], idx[s]] += x
    out = w.sum(axis=0)
    dangling = out == 0
    w[:, ~dangling] /= out[~dangling]
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        rank = 0.85 * (w @ rank + rank[dangling].sum() / n) + 0.15 / n
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.item: r.score for r in graph.weighted_pagerank(df).collect()}
    assert set(got) == set(nodes)
    for name in nodes:
        assert math.isclose(got[name], rank[idx[name]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0)


def test_checkpoint_dir_is_read_from_the_session(spark):
    from cartlens.session import checkpoint_root
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()
    assert os.path.isabs(checkpoint_root(spark).replace("file:", ""))
