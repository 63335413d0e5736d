"""Files and tables: CSV input, exported rules, upserted tables, and the whole run."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlens import session
from cartlens.operators import graph, recommend
from cartlens.operators.approx import frequent_values
from cartlens.operators.baskets import basket_items, basket_matrix_long, item_labels
from cartlens.operators.keyed_table import LatestVersionTable
from cartlens.operators.versions import latest_version
from cartlens.plans import run
from cartlens.plans.common import DEFAULTS
from cartlens.plans.io import read_feed_lines
from cartlens.plans.quality import merge_arrivals
from cartlens.plans.run import analyze_csv, run_basket_analysis
from cartlens.sources import feed, rules_csv
from cartlens.sources.csv_files import read_transactions_csv

HEADER = "order_id,user_id,product_id,product_name,product_category,quantity,item_price,order_timestamp,days_since_last_order,is_reorder"
VERSIONS = "line_id long, quantity long, ingested_at timestamp"


def day(n, hour=12):
    return dt.datetime(2024, 1, n, hour)


def test_a_line_with_very_many_quotes_is_quarantined(spark):
    lines = spark.createDataFrame([("a", 2, '"' * 200_000), ("a", 3, ',"' * 100_001)], "file_name string, line_no int, line string")
    good, bad = feed.split_parsed(feed.parse_lines(lines))
    assert good.count() == 0 and bad.count() == 2


def test_csv_columns_are_found_by_name_and_text_stays_exact(spark, tmp_path):
    # Made-up rows; the second file has its columns the other way round.
    (tmp_path / "a.csv").write_text(HEADER + '\n1,2,3," Mug, ""big""\nblue\\ ","Home ",1,2.5000,2024-01-02 03:04:05.000006,,true\n1,,3,,,1,,,,\n', newline="")
    names = HEADER.split(",")
    (tmp_path / "b.csv").write_text("﻿" + ",".join(names[::-1]) + "\r\n" + ",".join(["0", "7", "2024-01-02T03:04:05", "1.25", "2", "Food", "Tea", "6", "5", "4"]) + "\r\n", newline="")
    rows = {r.product_id if r.product_name else None: r for r in read_transactions_csv(spark, str(tmp_path)).collect()}
    assert rows[3].product_name == ' Mug, "big"\nblue\\ ' and rows[3].product_category == "Home "
    assert rows[3].order_timestamp == dt.datetime(2024, 1, 2, 3, 4, 5, 6) and rows[3].is_reorder is True
    assert (rows[6].order_id, rows[6].product_category, rows[6].days_since_last_order, rows[6].is_reorder) == (4, "Food", 7, False)
    assert rows[None].user_id is None and rows[None].item_price is None
    (tmp_path / "c.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_transactions_csv(spark, str(tmp_path))


def test_missing_paths_fail_clearly(spark, tmp_path):
    for read in (read_transactions_csv, read_feed_lines):
        with pytest.raises(FileNotFoundError):
            read(spark, str(tmp_path / "nothing"))


def test_exported_labels_keep_their_blanks(spark, tmp_path):
    columns = rules_csv._COLUMNS
    rows = [("Bakery ", " Tea", *[1.5] * (len(columns) - 2)), ("A, B", 'C "x"', *[float("inf")] * (len(columns) - 2))]
    schema = ", ".join(f"{c} {'string' if i < 2 else 'double'}" for i, c in enumerate(columns))
    for part in (rows, []):
        rules_csv.write_rules_csv(spark.createDataFrame(part, schema), str(tmp_path / "rules"))
        assert [tuple(r) for r in rules_csv.read_rules_csv(spark, str(tmp_path / "rules")).collect()] == part


def test_a_rule_without_antecedents_fires_on_every_basket(spark):
    rules = spark.createDataFrame([([], ["Tea"], 2.0, 0.5, 0.1), (["Mug"], [], 3.0, 0.5, 0.1)],
                                  "antecedents array<string>, consequents array<string>, lift double, confidence double, support double")
    carts = spark.createDataFrame([(1, ["Mug"]), (2, ["Tea"]), (3, [])], "cart_id long, items array<string>")
    found = recommend.recommend(carts, recommend.matchable_rules(rules), ["cart_id"]).collect()
    assert {r.cart_id: r.recommended_item for r in found} == {1: "Tea", 2: None, 3: None}


def test_days_merged_again_lose_and_double_nothing(spark, tmp_path):
    rows = [(1, 5, day(1)), (2, 1, day(1)), (1, 6, day(2)), (3, 1, day(2)), (3, 2, day(2, 20)), (4, 4, day(2, 21))]
    lines = spark.createDataFrame(rows, VERSIONS)
    table = LatestVersionTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    merge_arrivals(table, lines.where(F.dayofmonth("ingested_at") == 1))
    merge_arrivals(table, lines.where((F.dayofmonth("ingested_at") == 2) & (F.hour("ingested_at") < 13)))  # at noon
    assert table.last_batch() == "2024-01-02"
    merge_arrivals(table, lines.where((F.dayofmonth("ingested_at") == 2) & (F.hour("ingested_at") > 13)))  # at night, the new rows only
    want = sorted(latest_version(lines).collect())
    assert sorted(table.read().collect()) == want
    table.compact()
    assert table.generation() == 1 and table.last_batch() == "2024-01-02"
    merge_arrivals(table, lines)
    assert sorted(table.read().collect()) == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in graph.linked_components(chain).collect()} == {0}


def test_matrix_of_more_than_ten_thousand_items(spark):
    baskets = spark.createDataFrame([(1, [f"i{n:05d}" for n in range(10_001)]), (2, ["i00003"])], "order_id long, items array<string>")
    cells = basket_matrix_long(baskets, item_labels(baskets))
    assert [tuple(r) for r in cells.groupBy("order_id").agg(F.count("*"), F.sum("present")).orderBy("order_id").collect()] == [(1, 10_001, 10_001), (2, 10_001, 1)]


@pytest.mark.parametrize("level", ["category", "product_name"])
def test_whole_run_from_csv_at_both_levels(spark, tmp_path, level):
    # Made-up orders: tea goes with mugs, and bread with butter.
    rows = [f"{i},{i % 7},{p},{name},{cat},1,2.0000,2024-01-{i % 28 + 1:02d} 10:00:00,,false" for i in range(60)
            for p, (name, cat) in enumerate((("Green Tea", "Drinks"), ("Mug", "Kitchen")) if i % 2 else (("Bread", "Bakery"), ("Butter", "Dairy")))]
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *rows]) + "\n")
    table = analyze_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), replace(DEFAULTS, level=level)).collect()
    strong = {(r.antecedent, r.consequent) for r in table if r.lift > 0}
    pairs = [("Drinks", "Kitchen"), ("Bakery", "Dairy")] if level == "category" else [("Green Tea", "Mug"), ("Bread", "Butter")]
    assert strong == {p for a, b in pairs for p in ((a, b), (b, a))} and {r.lift for r in table} == {0.0, 2.0}
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert read("summary").first().total_rows == 120 and read("baskets").count() == 60
    assert read("time_features").agg(F.sum("rows")).first()[0] == 120
    assert read("top_rules").count() == 4 == rules_csv.read_rules_csv(spark, str(tmp_path / "out" / "association_rules_csv")).count()


def test_runs_at_both_levels_share_the_lines(spark, tmp_path, monkeypatch):
    # Made-up orders with empty ids and categories; every line comes twice.
    rows = [f"{i if i % 5 else ''},{i % 7},{p},{name},{cat if i % 3 else ''},1,2.0000,2024-01-{i % 28 + 1:02d} 10:00:00,,{'true' if i % 2 else ''}"
            for i in range(30) for p, (name, cat) in enumerate((("Green Tea", "Drinks"), ("Mug", "Kitchen")) if i % 2 else (("Bread", "Bakery"), ("Butter", "Dairy")))]
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *rows, *rows]) + "\n")
    settings = [replace(DEFAULTS, level="category"), replace(DEFAULTS, level="product_name")]
    alone = [analyze_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "alone" / p.level), p) for p in settings]
    calls = []
    counted = lambda name, f: lambda *args: (calls.append(name), f(*args))[1]
    monkeypatch.setattr(run, "read_transactions_csv", counted("files", run.read_transactions_csv))
    monkeypatch.setattr(run, "line_tables", counted("line tables", run.line_tables))
    both = analyze_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "both"), settings)
    assert calls == ["files", "line tables"]
    assert sorted(map(tuple, both.collect())) == sorted(tuple(r) for table in alone for r in table.collect()) != []
    for p in settings:
        tables = {f.name for f in (tmp_path / "alone" / p.level).iterdir() if not f.name.endswith("_csv")}
        assert len(tables) == 16
        for name in tables:
            first, second = (sorted(map(str, spark.read.parquet(str(tmp_path / side / p.level / name)).collect())) for side in ("alone", "both"))
            assert first == second, name


def test_a_level_given_twice_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="once"):
        analyze_csv(spark, str(tmp_path), str(tmp_path / "out"), [DEFAULTS, DEFAULTS])


def test_unknown_level_is_refused(spark, tmp_path):
    lines = spark.createDataFrame([], "order_id long, product_category string, quantity long")
    with pytest.raises(ValueError, match="level"):
        run_basket_analysis(lines, basket_items(lines), str(tmp_path / "out"), replace(DEFAULTS, level="shelf"))
    assert not os.path.exists(tmp_path / "out")


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {"spark.checkpoint.dir": None}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())


def test_frequent_values_stay_within_their_error(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 10 == 0, F.lit(-1)).when(F.col("id") % 50 == 1, F.lit(-2))
                                      .when(F.col("id") % 50 == 2, F.lit(None)).otherwise(F.col("id")).alias("value"))
    found = {r.value: r.est for r in frequent_values(rows, "value", 0.01, 2000).collect()}
    assert set(found) == {-1, -2} and abs(found[-1] - 6000) <= 60 and abs(found[-2] - 1200) <= 60
    with pytest.raises(ValueError, match="counters"):
        frequent_values(spark.range(500), "id", 0.001, 100)
