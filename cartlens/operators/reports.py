"""Report tables over transactions: profiles, category and monthly aggregates."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlens.operators.features import time_columns
from cartlens.session import materialize

REVENUE_TYPE = "decimal(38,4)"


def line_revenue() -> F.Column:
    """quantity * item_price as exact decimal; null when the price is null."""
    return F.col("quantity").cast("decimal(20,0)") * F.col("item_price")


def dataset_summary(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("product_category").alias("unique_categories"),
        F.to_date(F.min("order_timestamp")).alias("first_date"),
        F.to_date(F.max("order_timestamp")).alias("last_date"),
    )


def category_counts(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_category").isNotNull())
            .groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("product_category")))


def revenue_by_category(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("product_category")))


def reorder_rate(lines: DataFrame) -> DataFrame:
    """Reordered share per category and whether it beats the plain mean of the
    category rates (each category weighs the same)."""
    rates = (lines.where(F.col("product_category").isNotNull())
             .groupBy("product_category")
             .agg((F.lit(100.0) * F.try_divide(F.count_if(F.col("is_reorder")).cast("double"),
                                               F.count("is_reorder").cast("double"))).alias("reorder_pct")))
    # The categories are few, so the mean over all of them is a one-partition window.
    mean = F.avg("reorder_pct").over(Window.partitionBy())
    return (rates.withColumn("above_mean", F.coalesce(F.col("reorder_pct") > mean, F.lit(False)))
            .orderBy(F.col("reorder_pct").desc_nulls_last(), F.col("product_category")))


def monthly_orders(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_timestamp").isNotNull() & F.col("order_id").isNotNull())
            .groupBy(F.date_format("order_timestamp", "yyyy-MM").alias("month_year"))
            .agg(F.count_distinct("order_id").alias("orders"))
            .orderBy("month_year"))


def monthly_category_revenue(valid_lines: DataFrame) -> DataFrame:
    return (valid_lines.where(F.col("order_timestamp").isNotNull() & F.col("product_category").isNotNull())
            .groupBy(F.date_format("order_timestamp", "yyyy-MM").alias("month_year"), "product_category")
            .agg(F.sum("quantity").cast("long").alias("units"),
                 F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def weekday_hour_orders(lines: DataFrame) -> DataFrame:
    t = time_columns(F.col("order_timestamp"))
    return (lines.where(F.col("order_timestamp").isNotNull() & F.col("order_id").isNotNull())
            .groupBy(t["day_of_week"].alias("day_of_week"), t["hour"].alias("hour"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.first(t["is_weekend"]).alias("is_weekend")))


def top_products_by_revenue(valid_lines: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` products by revenue per category; Spark plans the rank
    filter as a per-category top-k before the sort."""
    revenue = (valid_lines.where(F.col("product_category").isNotNull() & F.col("item_price").isNotNull()
                                 & F.col("product_id").isNotNull())
               .groupBy("product_category", "product_id")
               .agg(F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue")))
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (revenue.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
            .select("product_category", "rank", "product_id", "revenue"))


def null_profile(lines: DataFrame) -> DataFrame:
    """Nulls and blank texts per column, one row per column, from one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for field in lines.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        blank = F.count_if(c.isNotNull() & (F.trim(c) == "")) if isinstance(field.dataType, StringType) else F.lit(0)
        aggs.append(blank.cast("long").alias(f"b__{field.name}"))
    wide = lines.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("null_count"),
                        F.col(f"b__{f.name}").alias("blank_count")) for f in lines.schema.fields]
    long = wide.select("_total", F.inline(F.array(*entries)))
    return long.select("column_name", "null_count", "blank_count",
                       F.try_divide(F.col("null_count").cast("double"), F.col("_total").cast("double")).alias("null_share"),
                       F.col("_total").alias("total_rows"))


def revenue_subtotals(valid_lines: DataFrame) -> DataFrame:
    """Units, revenue and orders by month, category and reorder flag, with all subtotals.

    ``all_*`` tells a dimension that is summed over from lines that lack its value.  Units and
    revenue add up, so only the finest sums are rolled up.  Orders don't: each order is
    reduced to its distinct cells first and then counts once in each row it belongs to.
    """
    dims = {"month_year": "all_months", "product_category": "all_categories", "is_reorder": "all_reorder"}
    cells = materialize(valid_lines.withColumn("month_year", F.date_format("order_timestamp", "yyyy-MM")).groupBy("order_id", *dims)
                        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue")), "order-cells")
    sums = (cells.groupBy(*dims).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")).cube(*dims)
            .agg(*((F.grouping(d) == 1).alias(flag) for d, flag in dims.items()), F.sum("units").cast("long").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))

    def level(summed: tuple[bool, ...]) -> Column:
        row = lambda cell: F.struct(*(F.lit(s).alias(flag) for s, flag in zip(summed, dims.values())),
                                    *((F.lit(None).cast(cells.schema[d].dataType) if s else cell[d]).alias(d) for s, d in zip(summed, dims)))
        return F.array_distinct(F.transform("_cells", row))

    per_order = cells.where("order_id is not null").groupBy("order_id").agg(F.collect_list(F.struct(*dims)).alias("_cells"))
    rows = per_order.select(F.inline(F.flatten(F.array(*map(level, product((False, True), repeat=3))))))
    orders = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("orders")).withColumnsRenamed({c: f"_{c}" for c in rows.columns})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns))
    return (sums.join(orders, same, "left")
            .select(*dims.values(), *dims, "units", "revenue", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))
