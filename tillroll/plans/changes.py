"""Jobs comparing today's snapshots with the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import changes, orders
from tillroll.sources import read_table


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose price moved against the stored dimension."""
    return changes.price_changes(read_table(spark, folder, "products"),
                                 read_table(spark, folder, "product_dim"))


def user_city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Known users whose city changed; the dimension insert keeps the first version."""
    return changes.user_city_changes(read_table(spark, folder, "users"),
                                     read_table(spark, folder, "user_dim"))


def reconcile_stored_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored carts against the same carts in today's snapshot, flagged same/changed/missing/new."""
    lines = orders.order_lines(read_table(spark, folder, "carts"), read_table(spark, folder, "products"))
    return changes.reconcile_carts(read_table(spark, folder, "order_fact"), lines)
