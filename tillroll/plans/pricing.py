"""Jobs about prices and stock over the stored facts and today's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.dates import parse_run_ts
from tillroll.functions.labels import stock_units
from tillroll.operators import pricing, stock
from tillroll.operators.orders import order_lines
from tillroll.operators.products import enrich_products
from tillroll.plans import DEFAULT_RUN_TS
from tillroll.session import run_dir
from tillroll.sinks import write_parquet
from tillroll.sources import read_table

VERSION = ["product_id", "price", "loaded_at", "version_id"]


def product_price_history(spark: SparkSession, folder: str, lake: str | None = None,
                          run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every price each product has had; today's versions are stored beside the old ones."""
    today = pricing.todays_versions(enrich_products(read_table(spark, folder, "products")), parse_run_ts(run_ts))
    added = write_parquet(today, run_dir(spark, lake, "warehouse/product_versions"))
    stored = read_table(spark, folder, "product_dim_history").select(*VERSION)
    return pricing.price_periods(stored.unionByName(added))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How each price change moved the product's daily sales."""
    return pricing.price_elasticity(read_table(spark, folder, "product_dim_history").select(*VERSION),
                                    read_table(spark, folder, "order_fact"))


def stock_cover(spark: SparkSession, folder: str, as_of: str = "2024-12-01", days: int = 30) -> DataFrame:
    """How many days each product's stock will last, to decide what to reorder."""
    return pricing.stock_cover(enrich_products(read_table(spark, folder, "products")),
                               read_table(spark, folder, "order_fact"), as_of, days)


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Which of today's order lines can be delivered from stock, first come first served."""
    lines = order_lines(read_table(spark, folder, "carts"), read_table(spark, folder, "products"))
    return stock.allocate_stock(lines, stock_units(F.col("product_id")))
