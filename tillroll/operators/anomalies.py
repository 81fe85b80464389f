"""Days on which a category sold unusually much or little."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.operators.common import stored

MAD_TO_SIGMA = 0.6745     # median distance from the median of a normal distribution, in standard deviations


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def _median(values: Column) -> Column:
    """Median of an array, null if it is empty; of an even number of values the mean of the middle two."""
    low, high = (F.floor((F.size(values) - k) / 2).cast("int") for k in (1, 0))
    return _with(F.array_sort(values), lambda ranked: (F.get(ranked, low) + F.get(ranked, high)) / 2)


def _median_and_spread(values: Column) -> Column:
    """The median, and the median distance from it."""
    return _with(_median(values), lambda middle: F.struct(
        middle.alias("expected"), _median(F.transform(values, lambda x: F.abs(x - middle))).alias("spread")))


def sales_anomalies(daily: DataFrame, days: int = 28, least_score: float = 3.5) -> DataFrame:
    """Dates whose revenue lies far from the median of the ``days`` dates before.

    ``daily`` holds (category, order_date, revenue), null being a category of its own.
    A category's series runs from its first date to the last date of all
    categories, with revenue 0 where it sold nothing.  The median and the median
    distance from it do not move with single odd days, unlike mean and deviation.
    Dates with fewer dates before them, and those after ``days`` of constant
    revenue, have no score and are never reported.
    """
    daily = stored(daily.where(F.col("order_date").isNotNull()).select("category", "order_date", "revenue"), "daily-revenue")
    last = daily.agg(F.max("order_date")).scalar()
    quiet = daily.groupBy("category").agg(F.min("order_date").alias("first")).select(
        "category", F.explode(F.sequence("first", last)).alias("order_date"), F.lit(0).cast("decimal(22,2)").alias("revenue"))
    series = (daily.unionByName(quiet).groupBy("category", "order_date")
              .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue")))
    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-days, -1)
    judged = (series.withColumn("_before", F.collect_list(F.col("revenue").cast("double")).over(before))
              .where(F.size("_before") == days).withColumn("_usual", _median_and_spread(F.col("_before")))
              .select("category", "order_date", "revenue", "_usual.*").where("spread > 0"))
    score = F.lit(MAD_TO_SIGMA) * (F.col("revenue").cast("double") - F.col("expected")) / F.col("spread")
    return judged.select("category", "order_date", "revenue", "expected", score.alias("score")).where(F.abs("score") >= least_score)
