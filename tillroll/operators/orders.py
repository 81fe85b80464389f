"""Cart operators: exploding items, the price lookup and priced order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.functions import exact_decimal, order_date
from tillroll.functions.money import LINE_MONEY
from tillroll.operators.common import first_per_key


def explode_cart_items(carts: DataFrame) -> DataFrame:
    """One row per cart item with its 0-based position; empty and null lists give no rows.

    A cart listed twice gives its items twice, and repeated items stay separate.
    """
    return (carts.select(
                F.col("src_pos").alias("cart_src_pos"), F.col("id").alias("cart_id"),
                F.col("userId").alias("user_id"), F.col("date"),
                F.posexplode("products").alias("item_pos", "item"))
            .select("cart_src_pos", F.col("item_pos").cast("int").alias("item_pos"), "cart_id",
                    "user_id", "date", F.col("item.productId").alias("product_id"),
                    F.col("item.quantity").alias("quantity")))


def price_lookup(products: DataFrame) -> DataFrame:
    """Each product id's category and price from its first snapshot row (smallest src_pos).

    Deduplicating first means the lookup never multiplies cart items.  The
    result has one row per product, so the join below is broadcast by AQE
    when the catalogue is small at run time, and a sort-merge join otherwise.
    """
    firsts = first_per_key(products.select("id", "src_pos", "category", "price"),
                           "id", "src_pos", ["category", "price"])
    return firsts.select(F.col("id").alias("product_id"), "category", "price")


def order_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Priced, dated order lines: one per cart item whose product is in the snapshot.

    ``unit_price`` is the exact decimal of the double price and
    ``total_amount`` the exact product with the quantity; nothing is rounded.
    ``order_date`` is the first ten characters of the date text.

    The prices, one row per product, are what each task holds of the join; the
    far more numerous items pass by unsorted.
    """
    items = explode_cart_items(carts).withColumn("order_date", order_date(F.col("date"))).drop("date")
    lines = items.join(price_lookup(products).hint("shuffle_hash"), "product_id", "inner")
    unit_price = exact_decimal(F.col("price"))
    return lines.select(
        "cart_src_pos", "item_pos", "cart_id", "user_id", "product_id", "category", "quantity",
        unit_price.alias("unit_price"),
        (unit_price * F.col("quantity")).cast(LINE_MONEY).alias("total_amount"),
        "order_date",
    )


def unmatched_cart_items(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart items the price lookup drops: their product id (null included) is unknown."""
    known = products.select(F.col("id").alias("product_id")).distinct()
    return (explode_cart_items(carts)
            .join(known, "product_id", "left_anti")
            .select("cart_src_pos", "item_pos", "cart_id", "product_id", "quantity"))


def cart_item_count(products_col):
    """Number of items in a cart's list; 0 for an empty or null list."""
    return F.when(products_col.isNull(), F.lit(0)).otherwise(F.size(products_col)).cast("int")


def cart_size_distribution(carts: DataFrame) -> DataFrame:
    """Carts per item count (first row per cart id), with the units they hold."""
    firsts = first_per_key(carts.select("id", "src_pos", "products"), "id", "src_pos", ["products"])
    sized = firsts.select(
        cart_item_count(F.col("products")).alias("n_items"),
        F.aggregate(F.coalesce(F.col("products"), F.array().cast("array<struct<productId:bigint,quantity:int>>")),
                    F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["quantity"].cast("bigint"), F.lit(0).cast("bigint")))
         .alias("units"))
    return sized.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_carts"),
                                        F.sum("units").cast("bigint").alias("units"))


def cart_date_audit(carts: DataFrame) -> DataFrame:
    """Carts whose date text yields no order date, with the reason."""
    reason = (F.when(F.col("date").isNull(), "null")
               .when(F.col("date") == "", "empty")
               .otherwise("unreadable"))
    return (carts.where(order_date(F.col("date")).isNull())
                 .select(F.col("src_pos").alias("cart_src_pos"), F.col("id").alias("cart_id"),
                         "date", reason.alias("reason")))


def unknown_cart_users(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Carts whose user is null or absent from the user snapshot."""
    known = users.select(F.col("id").alias("userId")).distinct()
    base = carts.select("src_pos", "id", "userId", cart_item_count(F.col("products")).alias("n_items"))
    null_user = base.where(F.col("userId").isNull()).withColumn("reason", F.lit("null_user"))
    unknown = (base.where(F.col("userId").isNotNull()).join(known, "userId", "left_anti")
                   .withColumn("reason", F.lit("unknown_user")))
    return (null_user.unionByName(unknown)
            .select(F.col("src_pos").alias("cart_src_pos"), F.col("id").alias("cart_id"),
                    F.col("userId").alias("user_id"), "reason", "n_items"))
