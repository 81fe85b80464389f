"""Next month's unit demand per category from the daily sales history.

The history is reduced with Spark aggregates to one row per category and
month before any modelling, so the model only ever sees a few hundred numbers
per category, whatever the size of the facts.  The model is a least-squares
linear trend over all complete months plus the mean deviation from that trend
in the same calendar month (an additive seasonal term), fitted per category
with the built-in regression aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

def monthly_units(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Units per category (null its own group) and month, from dated fact lines.

    Facts are summed per product and day first (partial aggregation on the
    map side), so the dimension join sees one row per product and day.
    """
    daily = (fact.where(F.col("order_date").isNotNull())
                 .groupBy("product_id", "order_date")
                 .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
    with_cat = daily.join(product_dim.select("product_id", "category"), "product_id")
    return (with_cat.groupBy("category", F.trunc("order_date", "month").alias("month"))
                    .agg(F.sum("units").cast("bigint").alias("units")))


def _months_between(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def _add_months(d: dt.date, n: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + n
    return dt.date(total // 12, total % 12 + 1, 1)


def category_demand_forecast(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Forecast units per category for the first month not fully observed.

    The forecast month follows the last complete month of the history: when
    the latest order date is not its month's last day, that month is still
    open, is left out of the fit and is the one forecast.  Every category gets
    a dense monthly series (months without sales count as zero) over all
    complete months; a category's trend is fitted on those
    months and its seasonal term is the mean residual of the months sharing
    the forecast's calendar month (zero when there are none).  Forecasts are
    never negative.
    """
    monthly = monthly_units(fact, product_dim)
    bounds = fact.where(F.col("order_date").isNotNull()).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    schema = ("category string, forecast_month date, forecast_units double, "
              "trend_units double, seasonal_units double, last_month_units bigint, "
              "n_months int")
    if bounds is None or bounds["last"] is None:
        return fact.sparkSession.createDataFrame([], schema)
    last_day: dt.date = bounds["last"]
    month_open = (last_day + dt.timedelta(days=1)).month == last_day.month
    target = last_day.replace(day=1) if month_open else _add_months(last_day.replace(day=1), 1)
    end = _add_months(target, -1)
    start = bounds["first"].replace(day=1)
    if start > end:
        return fact.sparkSession.createDataFrame([], schema)
    n_months = _months_between(start, end) + 1

    # One row per category and fitted month: the category list is exploded
    # against the month sequence, then the sales are joined on.  Joins on the
    # category are null-safe, so the null category keeps its own series.
    categories = monthly.select("category").distinct()
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month")))
    grid = categories.select(F.col("category").alias("_cat"), months.alias("_month"))
    sales = monthly.alias("m")
    series = (grid.join(sales, F.col("_cat").eqNullSafe(F.col("m.category"))
                        & (F.col("_month") == F.col("m.month")), "left")
                  .select(F.col("_cat").alias("category"), F.col("_month").alias("month"),
                          F.coalesce(F.col("m.units"), F.lit(0)).cast("double").alias("units"),
                          F.months_between("_month", F.lit(start)).cast("int").alias("t")))
    fits = series.groupBy("category").agg(
        F.regr_slope("units", "t").alias("slope"),
        F.regr_intercept("units", "t").alias("intercept"),
        F.avg("units").alias("mean_units"),
        F.max(F.when(F.col("month") == F.lit(end), F.col("units"))).alias("last_units"))
    t_target = n_months
    fitted = fits.select(F.col("category").alias("_cat"), "slope", "intercept")
    residuals = (series.join(fitted, F.col("category").eqNullSafe(F.col("_cat")))
                       .where(F.month("month") == F.lit(target.month))
                       .groupBy("category")
                       .agg(F.avg(F.col("units") - (F.col("intercept") + F.col("slope") * F.col("t")))
                             .alias("seasonal"))
                       .select(F.col("category").alias("_cat"), "seasonal"))
    # A single fitted month has no slope: its trend is its mean.
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.lit(t_target), F.col("mean_units"))
    seasonal = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return fits.join(residuals, F.col("category").eqNullSafe(F.col("_cat")), "left").select(
        "category", F.lit(target).alias("forecast_month"),
        F.greatest(trend + seasonal, F.lit(0.0)).alias("forecast_units"),
        trend.alias("trend_units"), seasonal.alias("seasonal_units"),
        F.col("last_units").cast("bigint").alias("last_month_units"),
        F.lit(n_months).alias("n_months"))
