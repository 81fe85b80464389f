"""Jobs over the stored warehouse: order facts with the product and user dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import anomalies, facts
from tillroll.sources import read_table


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_fact")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_dim")


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_dim")


def daily_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.daily_category_revenue(_fact(spark, folder), _products(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return facts.monthly_revenue_trend(_fact(spark, folder))


def cumulative_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.cumulative_daily_revenue(_fact(spark, folder))


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.user_order_summary(_fact(spark, folder), _users(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.city_revenue(_fact(spark, folder), _users(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return facts.top_products_per_category(_fact(spark, folder), _products(spark, folder), k)


def category_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return facts.category_month_rollup(_fact(spark, folder), _products(spark, folder))


def price_bucket_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.price_bucket_revenue(_fact(spark, folder), _products(spark, folder))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.weekday_sales(_fact(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return facts.top_customers(_fact(spark, folder), _users(spark, folder), k)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return facts.new_vs_returning_customers(_fact(spark, folder))


def cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.cart_totals(_fact(spark, folder))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return facts.repeat_customer_rate(_fact(spark, folder))


def rfm_segments(spark: SparkSession, folder: str, as_of: str = "2025-01-02") -> DataFrame:
    return facts.rfm_segments(_fact(spark, folder), as_of)


def stale_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return facts.stale_dimension_rows(_products(spark, folder))


def lookup_user_orders(spark: SparkSession, folder: str, user_id: int = 1,
                       start: str = "2024-06-01", end: str = "2024-06-30") -> DataFrame:
    return facts.lookup_user_orders(_fact(spark, folder), _products(spark, folder), user_id, start, end)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return facts.cohort_retention(_fact(spark, folder))


def category_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    return facts.category_share_shift(_fact(spark, folder), _products(spark, folder))


def sales_anomalies(spark: SparkSession, folder: str, days: int = 28, least_score: float = 3.5) -> DataFrame:
    """Days on which a category sold unusually much or little: broken loads, wrong prices, real surprises."""
    return anomalies.sales_anomalies(daily_category_revenue(spark, folder), days, least_score)
