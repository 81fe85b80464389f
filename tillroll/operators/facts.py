"""Analyses over the stored order facts and the dimensions.

Facts are the large side.  Wherever a result is per category, bucket or
city, facts are first reduced per dimension key (product or user) with
map-side partial aggregation, then joined to the dimension, which has one row
per key; the join therefore moves one row per product or user instead of one
per fact, and a hot product or user cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.functions import mean_half_up
from tillroll.functions.labels import high_rated, price_bucket
from tillroll.operators.ranking import global_rank, ntile_of_rank
from tillroll.session import checkpoint_dir

WIDE_MONEY = "decimal(22,2)"


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def _money(col: Column) -> Column:
    return col.cast(WIDE_MONEY)


def daily_category_revenue(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_u"), F.sum("total_amount").alias("_r"))
    joined = per_product.join(product_dim.select("product_id", "category"), "product_id")
    return joined.groupBy("order_date", "category").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.sum("_u").cast("bigint").alias("units"),
        _money(F.sum("_r")).alias("revenue"))


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue, lines and carts per month with the change against the previous month.

    The window runs over the monthly table (one row per calendar month), not
    over facts.
    """
    monthly = (fact.where(F.col("order_date").isNotNull())
                   .groupBy(month_of(F.col("order_date")).alias("order_month"))
                   .agg(_money(F.sum("total_amount")).alias("revenue"),
                        F.count(F.lit(1)).alias("n_lines"),
                        F.count_distinct("cart_id").alias("n_carts")))
    prev = F.lag("revenue").over(Window.orderBy("order_month"))
    with_prev = monthly.withColumn("prev_revenue", prev)
    change = F.when(F.col("prev_revenue") != 0,
                    F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double"))
    return with_prev.withColumn("change_pct", change)


def cumulative_daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per order date and its running total (window over the daily table)."""
    daily = (fact.where(F.col("order_date").isNotNull())
                 .groupBy("order_date").agg(F.sum("total_amount").alias("_r")))
    running = F.sum("_r").over(Window.orderBy("order_date")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("order_date", _money(F.col("_r")).alias("day_revenue"),
                        _money(running).alias("cumulative_revenue"))


def user_order_summary(fact: DataFrame, user_dim: DataFrame) -> DataFrame:
    per_user = (fact.where(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("cart_id").alias("n_carts"),
                         F.sum("quantity").cast("bigint").alias("units"),
                         _money(F.sum("total_amount")).alias("revenue"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    return (per_user.join(user_dim.select("user_id", "city"), "user_id", "left")
                    .select("user_id", "city", "n_lines", "n_carts", "units", "revenue",
                            "first_order_date", "last_order_date"))


def city_revenue(fact: DataFrame, user_dim: DataFrame) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_r"))
    joined = per_user.join(user_dim.select("user_id", "city"), "user_id")
    return joined.groupBy("city").agg(
        F.count_distinct("user_id").alias("n_users"), F.sum("_n").cast("bigint").alias("n_lines"),
        _money(F.sum("_r")).alias("revenue"))


def top_products_per_category(fact: DataFrame, product_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each category (ties by product id).

    Spark limits each window group before the shuffle, so a large category
    sends only its top candidates to the ranking task.
    """
    per_product = fact.groupBy("product_id").agg(_money(F.sum("total_amount")).alias("revenue"),
                                                 F.sum("quantity").cast("bigint").alias("units"))
    joined = per_product.join(product_dim.select("product_id", "category", "title"), "product_id")
    rank = F.row_number().over(Window.partitionBy("category")
                               .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")))
    return (joined.withColumn("rank", rank).where(F.col("rank") <= k)
                  .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "title",
                          "revenue", "units"))


def category_month_rollup(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Revenue by category and month, with category subtotals and a grand total.

    ``grouping_id`` tells subtotal rows from detail rows whose category or
    month happens to be null.
    """
    per_product = fact.groupBy("product_id", month_of(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_r"))
    joined = per_product.join(product_dim.select("product_id", "category"), "product_id")
    rolled = joined.rollup("category", "order_month").agg(
        F.grouping_id().alias("_gid"), F.sum("_n").cast("bigint").alias("n_lines"),
        _money(F.sum("_r")).alias("revenue"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "category")
              .otherwise("total"))
    return rolled.select(level.alias("level"), "category", "order_month", "n_lines", "revenue")


def price_bucket_revenue(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_u"), F.sum("total_amount").alias("_r"))
    joined = per_product.join(product_dim.select("product_id", "price_bucket"), "product_id")
    return joined.groupBy("price_bucket").agg(
        F.count_distinct("product_id").alias("n_products"), F.sum("_n").cast("bigint").alias("n_lines"),
        F.sum("_u").cast("bigint").alias("units"), _money(F.sum("_r")).alias("revenue"))


def weekday_sales(fact: DataFrame) -> DataFrame:
    """Sales per ISO weekday (1 = Monday .. 7 = Sunday)."""
    return (fact.where(F.col("order_date").isNotNull())
                .groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"))
                .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("cart_id").alias("n_carts"),
                     _money(F.sum("total_amount")).alias("revenue")))


def top_customers(fact: DataFrame, user_dim: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest revenue and their share of all revenue.

    The top k come from a per-task top-k merged once (``orderBy().limit()``),
    and the grand total is a second aggregate over the same scan's output.
    """
    per_user = fact.groupBy("user_id").agg(_money(F.sum("total_amount")).alias("revenue"),
                                           F.count(F.lit(1)).alias("n_lines"))
    total = fact.agg(F.sum("total_amount").alias("_total")).scalar()
    top = (per_user.where(F.col("user_id").isNotNull())
                   .orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id")).limit(k))
    # The window runs over the k rows kept, not over customers.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id"))).cast("int"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return (ranked.join(user_dim.select("user_id", "username", "city"), "user_id", "left")
                      .select("rank", "user_id", "username", "city", "revenue", "n_lines",
                              share.alias("share")))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month, buyers in their first month versus buyers who bought before."""
    per_user_month = (fact.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                          .groupBy("user_id", month_of(F.col("order_date")).alias("order_month"))
                          .agg(F.sum("total_amount").alias("_r")))
    # Each user has at most one row per month, so this window holds few rows per user.
    first = F.min("order_month").over(Window.partitionBy("user_id"))
    tagged = per_user_month.withColumn("_new", F.col("order_month") == first)
    return tagged.groupBy("order_month").agg(
        F.count_if(F.col("_new")).alias("n_new"), F.count_if(~F.col("_new")).alias("n_returning"),
        _money(F.coalesce(F.sum(F.when(F.col("_new"), F.col("_r"))), F.lit(0))).alias("revenue_new"),
        _money(F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_r"))), F.lit(0))).alias("revenue_returning"))


def cart_totals(fact: DataFrame) -> DataFrame:
    """Whole-cart figures per stored cart; more than one load date reveals a reload.

    Products are the only distinct count, so no row is copied before the
    shuffle; the set of load dates is no longer than the number of days.
    """
    return (fact.where(F.col("cart_id").isNotNull())
                .groupBy("cart_id")
                .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_lines"),
                     F.count_distinct("product_id").alias("n_products"),
                     F.sum("quantity").cast("bigint").alias("units"),
                     _money(F.sum("total_amount")).alias("cart_value"),
                     F.min("order_date").alias("order_date"),
                     F.size(F.collect_set(F.to_date("created_at"))).cast("bigint").alias("n_loads")))


def repeat_customer_rate(fact: DataFrame) -> DataFrame:
    per_user = (fact.where(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count_distinct("cart_id").alias("_carts")))
    return per_user.agg(F.count(F.lit(1)).alias("n_customers"),
                        F.count_if(F.col("_carts") >= 2).alias("n_repeat")).select(
        "n_customers", "n_repeat",
        F.when(F.col("n_customers") > 0, F.col("n_repeat") / F.col("n_customers")).alias("repeat_rate"))


def rfm_segments(fact: DataFrame, as_of: str = "2025-01-02", buckets: int = 5) -> DataFrame:
    """Recency, frequency and money per customer, each scored 1..5 by equal-count groups.

    Scores come from global ranks (ties broken by user id) computed without
    a single-partition window.  The customer table is checkpointed first, so
    that the facts are read once.
    """
    checkpoint_dir(fact.sparkSession)
    per_user = (fact.where(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.max("order_date").alias("_last"),
                         F.count_distinct("cart_id").alias("frequency"),
                         _money(F.sum("total_amount")).alias("monetary"))
                    .where(F.col("_last").isNotNull())
                    .select("user_id", F.datediff(F.lit(as_of).cast("date"), F.col("_last"))
                            .cast("int").alias("recency_days"), "frequency", "monetary")
                    .checkpoint())
    n = per_user.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(per_user, [F.col("recency_days").desc(), F.col("user_id")], "_r_rank")
    ranked = global_rank(ranked, [F.col("frequency").asc(), F.col("user_id")], "_f_rank")
    ranked = global_rank(ranked, [F.col("monetary").asc_nulls_first(), F.col("user_id")], "_m_rank")
    return ranked.select(
        "user_id", "recency_days", "frequency", "monetary",
        ntile_of_rank(F.col("_r_rank"), n, buckets).alias("r_score"),
        ntile_of_rank(F.col("_f_rank"), n, buckets).alias("f_score"),
        ntile_of_rank(F.col("_m_rank"), n, buckets).alias("m_score"))


def stale_dimension_rows(product_dim: DataFrame) -> DataFrame:
    """Dimension rows whose bucket or flag no longer matches the stored price or score."""
    expected_bucket = price_bucket(F.col("price"))
    expected_flag = high_rated(F.col("rating_score"))
    rows = product_dim.select("product_id", "price", "price_bucket",
                              expected_bucket.alias("expected_bucket"), "rating_score", "high_rated",
                              expected_flag.alias("expected_high_rated"))
    return rows.where(~F.col("price_bucket").eqNullSafe(F.col("expected_bucket"))
                      | ~F.col("high_rated").eqNullSafe(F.col("expected_high_rated")))


def lookup_user_orders(fact: DataFrame, product_dim: DataFrame, user_id: int,
                       start: str, end: str) -> DataFrame:
    """One customer's stored lines in an inclusive date range, with product title and category.

    The filter reaches the Parquet scan, facts laid out by ``order_month`` are
    read for the months of the range only, and the product side is cut down to the
    products the selected lines reference before the join.  No broadcast is
    forced: one customer may hold a large share of all lines, so AQE picks a
    broadcast only when the measured size of a side allows it.
    """
    lines = fact.where((F.col("user_id") == F.lit(user_id))
                       & F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if "order_month" in fact.columns:
        lines = lines.where(F.col("order_month").between(start[:7], end[:7]))
    wanted = lines.select("product_id").distinct()
    products = (product_dim.select("product_id", "title", "category")
                           .join(wanted, "product_id", "left_semi"))
    return lines.join(products, "product_id", "left").select(*fact.columns, "title", "category")


def product_sums(fact: DataFrame) -> DataFrame:
    """Per product: orders, revenue and how many orders have an amount."""
    return fact.groupBy("product_id").agg(
        F.count("order_id").alias("_n"), F.sum("total_amount").cast("decimal(20,2)").alias("_r"),
        F.count("total_amount").alias("_na"))


def merge_product_sums(before: DataFrame, new: DataFrame) -> DataFrame:
    """Product sums over the facts behind both tables."""
    return before.unionByName(new).groupBy("product_id").agg(
        F.sum("_n").alias("_n"), F.sum("_r").cast("decimal(20,2)").alias("_r"), F.sum("_na").alias("_na"))


def category_sales(fact: DataFrame, product_dim: DataFrame, run_ts: str,
                   revenue_type: str = "decimal(12,2)", mean_type: str = "decimal(10,2)") -> DataFrame:
    """Per product category over all stored facts, stamped with the run date.

    Facts loaded twice count twice.  A revenue that does not fit
    ``revenue_type`` fails the job instead of being stored wrong.
    """
    return category_totals(product_sums(fact), product_dim, run_ts, revenue_type, mean_type)


def category_totals(per_product: DataFrame, product_dim: DataFrame, run_ts: str,
                    revenue_type: str = "decimal(12,2)", mean_type: str = "decimal(10,2)") -> DataFrame:
    """``category_sales`` from the sums per product; a product counts in the category it has now."""
    joined = per_product.join(product_dim.select("product_id", "category"), "product_id")
    grouped = joined.groupBy("category").agg(F.sum("_n").cast("bigint").alias("total_orders"),
                                             F.sum("_r").alias("_rev"), F.sum("_na").alias("_na"))
    precision, scale = [int(x) for x in revenue_type[revenue_type.index("(") + 1:-1].split(",")]
    limit = 10 ** (precision - scale)
    revenue = F.when(F.abs(F.col("_rev")) >= limit,
                     F.raise_error(F.concat(F.lit("category revenue exceeds " + revenue_type + ": "),
                                            F.col("_rev").cast("string"))).cast(revenue_type)
                     ).otherwise(F.col("_rev").cast(revenue_type))
    return grouped.select(
        "category", "total_orders", revenue.alias("total_revenue"),
        mean_half_up(F.col("_rev"), F.col("_na"), mean_type).alias("avg_order_value"),
        F.to_date(F.lit(run_ts).cast("timestamp_ntz")).alias("report_date"))


def _month_start(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per first-purchase month and each later month: how many of that cohort bought.

    Facts are first reduced to one row per customer and month, so the window
    that finds each customer's first month holds at most one row per month
    for that customer, however many lines a busy customer has.  The cohort
    sizes are the month-0 counts of the same table.
    """
    per_month = (fact.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                     .select("user_id", month_of(F.col("order_date")).alias("order_month"))
                     .distinct())
    tagged = per_month.withColumn("cohort_month",
                                  F.min("order_month").over(Window.partitionBy("user_id")))
    counts = tagged.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("n_customers"))
    sizes = (counts.where(F.col("order_month") == F.col("cohort_month"))
                   .select("cohort_month", F.col("n_customers").alias("cohort_size")))
    months_since = F.months_between(_month_start(F.col("order_month")),
                                    _month_start(F.col("cohort_month"))).cast("int")
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", months_since.alias("months_since"), "cohort_size",
        "n_customers", (F.col("n_customers") / F.col("cohort_size")).alias("retention"))


def category_share_shift(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Each category's share of monthly revenue and its change against the previous month.

    Facts are reduced per product and month before the dimension join, and
    the later steps run over the small month-by-category table.  The
    previous share is that of the calendar month before: 0 when the category
    sold nothing then while others did, null when nothing was sold that month.
    Lines whose product is not in the dimension count under a null category.
    """
    per_product = (fact.where(F.col("order_date").isNotNull())
                       .groupBy("product_id", month_of(F.col("order_date")).alias("order_month"))
                       .agg(F.sum("total_amount").alias("_r")))
    monthly = (per_product.join(product_dim.select("product_id", "category"), "product_id", "left")
                          .groupBy("order_month", "category").agg(F.sum("_r").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("order_month"))
    shares = monthly.select(
        "order_month", "category", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
        F.date_format(F.add_months(_month_start(F.col("order_month")), -1), "yyyy-MM")
         .alias("prev_month"))
    months = monthly.select(F.col("order_month").alias("_seen")).distinct()
    prev = shares.select(F.col("order_month").alias("_pm"), F.col("category").alias("_pc"),
                         F.col("share").alias("_ps"))
    joined = (shares.join(months, F.col("prev_month") == F.col("_seen"), "left")
                    .join(prev, (F.col("prev_month") == F.col("_pm"))
                          & F.col("category").eqNullSafe(F.col("_pc")), "left"))
    prev_share = F.when(F.col("_seen").isNotNull(), F.coalesce(F.col("_ps"), F.lit(0.0)))
    return joined.select("order_month", "category", _money(F.col("revenue")).alias("revenue"),
                         "share", prev_share.alias("prev_share"),
                         (F.col("share") - prev_share).alias("share_change"))
