"""Jobs about customers: accounts of one person, and the chance of a next purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.sources import read_table, read_tables


def match_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts belong to one customer, so that people with several accounts count once."""
    return customers.match_accounts(*read_tables(spark, folder, "users", "user_dim"))


def predict_next_purchase(spark: SparkSession, folder: str, as_of: str = "2024-11-01", days: int = 30) -> DataFrame:
    """How likely each customer buys again soon, learned from purchases before ``as_of``."""
    return customers.next_purchase(read_table(spark, folder, "order_fact"), as_of, days)
