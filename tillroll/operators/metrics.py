"""Batch metrics over order lines: category figures, KPIs and the daily report.

An order is a line, not a cart: every count here counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.functions import mean_half_up
from tillroll.functions.dates import run_stamps

REPORT_MONEY = "decimal(20,2)"


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Exact revenue per non-null category; null when every amount is null."""
    return (lines.where(F.col("category").isNotNull())
                 .groupBy("category")
                 .agg(F.sum("total_amount").cast("decimal(28,6)").alias("revenue")))


def category_summary(lines: DataFrame) -> DataFrame:
    """Lines, revenue, mean line value and units per non-null category (text compared exactly)."""
    return (category_summary_from(category_figures(lines).where(F.col("category").isNotNull()))
            .select("category", "total_orders", "total_revenue", "avg_order_value", "units_sold"))


def _top_of(revenues: DataFrame) -> DataFrame:
    """Exactly one row: the category with the largest revenue, ties to the first name."""
    # min_by over (revenue missing?, -revenue, name) picks the largest revenue, then
    # the name that sorts first; an empty input still yields one (null) row.
    key = F.struct(F.col("revenue").isNull(), -F.col("revenue"), F.col("category"))
    return revenues.agg(F.min_by("category", key).alias("top_category"))


def top_category(lines: DataFrame) -> DataFrame:
    return _top_of(revenue_by_category(lines))


def category_figures(lines: DataFrame) -> DataFrame:
    """Partial figures per category, the null category included.

    Every batch figure is derived from this small table, so the lines are
    scanned and shuffled once, with map-side partial aggregation.
    """
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count("cart_id").alias("_carted_lines"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_n_amounts"),
        F.sum("quantity").cast("bigint").alias("_units"),
    )


def _top_key():
    # Orders categories so that min_by picks a real category with the largest
    # revenue, then the name that sorts first.
    return F.struct(F.col("category").isNull(), F.col("_revenue").isNull(),
                    -F.col("_revenue"), F.col("category"))


def kpis(lines: DataFrame) -> DataFrame:
    """The run's five headline figures as one row (zeros and a null mean when empty)."""
    revenue = F.sum("_revenue")
    n_amounts = F.sum("_n_amounts")
    return category_figures(lines).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.round(F.coalesce(revenue, F.lit(0)), 2).cast(REPORT_MONEY).alias("total_revenue"),
        mean_half_up(revenue, F.coalesce(n_amounts, F.lit(0)), REPORT_MONEY).alias("avg_order_value"),
        F.min_by(F.when(F.col("category").isNotNull(), F.col("category")), _top_key()).alias("top_category"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_units_sold"),
    )


def nest_sorted_expr(order_col, fields: list[str], when=None):
    """Aggregate expression: rows as an array of structs ordered by ``order_col``.

    With ``when``, only rows meeting it are collected (collect_list skips nulls).
    """
    packed = F.struct(order_col.alias("_k"), *[F.col(f).alias(f) for f in fields])
    if when is not None:
        packed = F.when(when, packed)
    return F.transform(F.array_sort(F.collect_list(packed)),
                       lambda e: F.struct(*[e[f].alias(f) for f in fields]))


def daily_report(lines: DataFrame, clean: DataFrame, run_ts: str) -> DataFrame:
    """The dated report of this batch as one row.

    Totals cover every line (null categories included); the category summary
    is ascending by category; the low-stock list keeps source order and
    repeats.  Both inputs are reduced first (lines to one row per category,
    products to their low-stock rows) and folded by a single aggregation.
    The low-stock list holds about a tenth of the catalogue in one value;
    ``low_stock_products`` offers the same rows as a table.
    """
    stamps = run_stamps(run_ts)
    summary = category_summary_from(category_figures(lines), keep_null=True)
    low = (clean.where(F.col("stock_status") == "Low Stock")
                .select(F.lit("low").alias("_part"), "src_pos", "title_clean", "stock_units"))
    parts = summary.withColumn("_part", F.lit("summary")).unionByName(low, allowMissingColumns=True)
    is_summary = F.col("_part") == "summary"
    summary_fields = ["category", "total_orders", "total_revenue", "avg_order_value", "units_sold"]
    revenue = F.sum(F.when(is_summary, F.col("_revenue")))
    return parts.agg(
        F.lit(stamps["report_date"]).alias("report_date"),
        F.lit(stamps["generated_at"]).alias("generated_at"),
        F.round(F.coalesce(revenue, F.lit(0)), 2).cast(REPORT_MONEY).alias("total_revenue"),
        F.coalesce(F.sum(F.when(is_summary, F.col("_lines"))), F.lit(0)).cast("bigint").alias("total_orders"),
        nest_sorted_expr(F.col("category"), summary_fields,
                         is_summary & F.col("category").isNotNull()).alias("category_summary"),
        nest_sorted_expr(F.col("src_pos"), ["title_clean", "stock_units"],
                         F.col("_part") == "low").alias("low_stock_products"),
    )


def category_summary_from(per_category: DataFrame, keep_null: bool = False) -> DataFrame:
    """Category summary rows from the per-category partial figures."""
    rows = per_category if keep_null else per_category.where(F.col("category").isNotNull())
    return rows.select(
        "category", F.col("_carted_lines").alias("total_orders"),
        F.round("_revenue", 2).cast(REPORT_MONEY).alias("total_revenue"),
        mean_half_up(F.col("_revenue"), F.col("_n_amounts"), REPORT_MONEY).alias("avg_order_value"),
        F.col("_units").alias("units_sold"), "_lines", "_revenue",
    )
