"""Price periods of products, how sales answered to price changes, and how long stock will last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillroll.functions.dates import run_ts_col
from tillroll.operators.products import first_clean_per_product
from tillroll.operators.warehouse import dedupe_rerun_facts, money_2dp, split_product_rows

TODAYS_VERSION = (1 << 63) - 1     # ranks after every stored version of the same time


def todays_versions(clean: DataFrame, run_ts: str) -> DataFrame:
    """One price version for each product the batch would merge: its last accepted price."""
    accepted, _ = split_product_rows(clean)
    return accepted.groupBy(F.col("id").alias("product_id")).agg(
        money_2dp(F.max_by("price", "src_pos")).alias("price")).select(
        "product_id", "price", run_ts_col(run_ts).alias("loaded_at"), F.lit(TODAYS_VERSION).alias("version_id"))


def _price_changes(versions: DataFrame, time: str) -> DataFrame:
    """The versions of each product whose price differs from the one before, in order of ``time``."""
    before = Window.partitionBy("product_id").orderBy(time)
    return (versions.withColumn("_before", F.lag("price").over(before))
                    .where(~F.col("price").eqNullSafe(F.col("_before"))).drop("_before"))


def price_periods(versions: DataFrame) -> DataFrame:
    """Every price a product has had, with the time from which and until which it held.

    ``versions`` holds (product_id, price, loaded_at, version_id).  Versions
    without a price are left out, and of those with one time only the last
    counts.  The current price has no end; a price that returns gets a new row.
    """
    last = (versions.where(F.col("price").isNotNull()).groupBy("product_id", "loaded_at")
                    .agg(F.max_by("price", "version_id").alias("price")))
    following = F.lead("loaded_at").over(Window.partitionBy("product_id").orderBy("loaded_at"))
    return _price_changes(last, "loaded_at").select(
        "product_id", "price", F.col("loaded_at").alias("valid_from"), following.alias("valid_to"))


def price_elasticity(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily units before and after each price change, and the midpoint elasticity.

    A product's price on a date is the last one loaded by the end of that date.
    Periods end with the latest order date of all facts, and lines that a rerun
    loaded again count once.  Facts are summed per product and day before they
    meet the periods.
    """
    latest = fact.agg(F.max("order_date")).scalar()
    dated = (versions.where(F.col("price").isNotNull())
                     .groupBy("product_id", F.to_date("loaded_at").alias("begins"))
                     .agg(F.max_by("price", F.struct("loaded_at", "version_id")).alias("price"))
                     .where(F.col("begins") <= latest))
    in_order = Window.partitionBy("product_id").orderBy("begins")
    periods = _price_changes(dated, "begins").select(
        "product_id", "begins", "price",
        F.coalesce(F.lead("begins").over(in_order), F.date_add(latest, 1)).alias("ends"))
    daily = (dedupe_rerun_facts(fact).groupBy(F.col("product_id").alias("_sold"), "order_date")
             .agg(F.sum("quantity").alias("_units")))
    sold = periods.join(daily, (F.col("product_id") == F.col("_sold")) & (F.col("order_date") >= F.col("begins"))
                        & (F.col("order_date") < F.col("ends")), "left")
    figures = sold.groupBy("product_id", "begins", "ends", "price").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"))
    days = F.datediff("ends", "begins")
    pairs = figures.select(
        "product_id", F.col("begins").alias("changed_on"), F.lag("price").over(in_order).alias("old_price"),
        F.col("price").alias("new_price"), F.lag(days).over(in_order).alias("old_days"), days.alias("new_days"),
        F.lag("units").over(in_order).alias("old_units"), F.col("units").alias("new_units")).where("old_days IS NOT NULL")
    o, n = F.col("old_units") / F.col("old_days"), F.col("new_units") / F.col("new_days")
    p, q = F.col("old_price").cast("double"), F.col("new_price").cast("double")

    def ratio(a, b):
        return F.when(b != 0, a / b)
    return pairs.withColumn("elasticity", ratio(ratio(n - o, n + o), ratio(q - p, q + p)))


def stock_cover(clean: DataFrame, fact: DataFrame, as_of: str, days: int) -> DataFrame:
    """Days that each product's stock lasts at its mean sales of the ``days`` days before ``as_of``."""
    end = F.lit(as_of).cast("date")
    sold = (dedupe_rerun_facts(fact).where((F.col("order_date") < end) & (F.col("order_date") >= F.date_sub(end, days)))
            .groupBy("product_id").agg(F.sum("quantity").alias("_sold")))
    units = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return (first_clean_per_product(clean).withColumnRenamed("id", "product_id").join(sold, "product_id", "left")
            .select("product_id", "title_clean", "stock_units", "stock_status", units.alias("units_sold"),
                    F.when(units > 0, F.col("stock_units") * F.lit(float(days)) / units).alias("days_left")))
