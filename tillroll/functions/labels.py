"""Catalogue labels: price bucket, discount suggestion, rating flag, stock."""

from pyspark.sql import Column, functions as F

# Upper bounds (exclusive) of the price buckets, in ascending order; anything
# else, a missing price included, is the last label.
PRICE_BUCKETS = [(20, "Budget"), (50, "Mid"), (100, "Premium")]
TOP_BUCKET = "Luxury"

# Rating thresholds (inclusive) for the suggested discount, highest first.
DISCOUNTS = [(4.5, "10% OFF"), (4.0, "5% OFF")]
NO_DISCOUNT = "No Discount"

HIGH_RATING = 4.0
LOW_STOCK_BELOW = 20
STOCK_SEED = 42
STOCK_RANGE = 200


def price_bucket(price: Column) -> Column:
    expr = None
    for bound, label in PRICE_BUCKETS:
        expr = F.when(price < bound, label) if expr is None else expr.when(price < bound, label)
    return expr.otherwise(TOP_BUCKET)


def discount_suggestion(score: Column) -> Column:
    expr = None
    for bound, label in DISCOUNTS:
        expr = F.when(score >= bound, label) if expr is None else expr.when(score >= bound, label)
    return expr.otherwise(NO_DISCOUNT)


def high_rated(score: Column) -> Column:
    """'Yes' when the unrounded score reaches 4.0; a missing score is 'No'."""
    return F.when(score >= HIGH_RATING, "Yes").otherwise("No")


def stock_units(product_id: Column, seed: int = STOCK_SEED, size: int = STOCK_RANGE) -> Column:
    """A repeatable stock level in 1..size derived from the product id.

    The first eight hex digits of md5('<seed>:<id>') as an integer, mod size, plus one.
    It depends only on the id, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), product_id.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.pmod(head, F.lit(size)) + 1).cast("int")


def stock_status(units: Column) -> Column:
    return F.when(units < LOW_STOCK_BELOW, "Low Stock").otherwise("In Stock")
