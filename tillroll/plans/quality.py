"""Quality jobs over the snapshots and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import orders, quality
from tillroll.operators.products import enrich_products
from tillroll.sources import read_table


def validate_products_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The product gate's figures; ``quality.enforce_gate`` stops a run that fails it."""
    return quality.products_gate(read_table(spark, folder, "products"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile({name: read_table(spark, folder, name)
                                 for name in ("products", "carts", "users")})


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = [("products", "id"), ("users", "id"), ("carts", "id"), ("product_dim", "product_id"),
            ("user_dim", "user_id"), ("order_fact", "order_id")]
    return quality.primary_key_violations(
        [(name, read_table(spark, folder, name).select(key), key) for name, key in keys])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_table(spark, folder, "order_fact")
    return quality.foreign_key_violations(fact, [
        ("user_id", read_table(spark, folder, "user_dim"), "user_id"),
        ("product_id", read_table(spark, folder, "product_dim"), "product_id"),
    ])


def duplicate_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    parts = [quality.duplicate_records(read_table(spark, folder, name), name)
             for name in ("products", "carts", "users")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    products = read_table(spark, folder, "products")
    carts = read_table(spark, folder, "carts")
    return quality.row_counts({
        "products": products,
        "carts": carts,
        "users": read_table(spark, folder, "users"),
        "cart_items": orders.explode_cart_items(carts),
        "clean_products": enrich_products(products),
        "order_lines": orders.order_lines(carts, products),
        "unmatched_items": orders.unmatched_cart_items(carts, products),
        "stored_facts": read_table(spark, folder, "order_fact"),
    })
