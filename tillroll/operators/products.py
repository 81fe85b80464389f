"""Catalogue operators: enrichment, curated datasets and the low-stock list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.functions import (
    clean_title, discount_suggestion, high_rated, nan_to_null, price_bucket, stock_status,
    stock_units,
)
from tillroll.operators.common import first_per_key, mean_as_double

PASS_THROUGH = ["id", "title", "price", "description", "category", "image"]


def enrich_products(products: DataFrame) -> DataFrame:
    """Clean and label each snapshot row (repeats kept), in one projection with no shuffle.

    Adds the cleaned title, the flattened rating, the price bucket, the
    discount suggestion and a repeatable stock level with its status. NaN
    prices and rates become null first.
    """
    price = nan_to_null(F.col("price"))
    score = nan_to_null(F.col("rating.rate"))
    base = products.select(
        F.col("src_pos"), F.col("id"), F.col("title"), price.alias("price"),
        F.col("description"), F.col("category"), F.col("image"),
        clean_title(F.col("title")).alias("title_clean"),
        score.alias("rating_score"),
        F.col("rating.count").cast("int").alias("rating_count"),
    )
    units = stock_units(F.col("id"))
    return base.select(
        "*",
        price_bucket(F.col("price")).alias("price_bucket"),
        discount_suggestion(F.col("rating_score")).alias("discount_suggestion"),
        units.alias("stock_units"),
        stock_status(units).alias("stock_status"),
    )


def curate_clean_products(clean: DataFrame) -> DataFrame:
    """Curated dataset from clean products: bucket recomputed, flag set on the
    unrounded score, then the score rounded half up to two places."""
    price = F.col("price").cast("double")
    score = F.col("rating_score")
    return clean.select(
        "src_pos", "id", "title", price.alias("price"), "description", "category", "image",
        "title_clean", F.round(score, 2).alias("rating_score"), "rating_count",
        price_bucket(price).alias("price_bucket"), "discount_suggestion", "stock_units",
        "stock_status", high_rated(score).alias("high_rated"),
    )


def curate_raw_products(products: DataFrame) -> DataFrame:
    """Curated dataset straight from raw products: flattened rating, bucket and flag,
    with no title cleaning, discount or stock."""
    price = nan_to_null(F.col("price"))
    rate = nan_to_null(F.col("rating.rate"))
    return products.select(
        "src_pos", "id", "title", price.alias("price"), "description", "category", "image",
        F.round(rate, 2).alias("rating_score"),
        F.col("rating.count").cast("int").alias("rating_count"),
        price_bucket(price).alias("price_bucket"),
        high_rated(rate).alias("high_rated"),
    )


def low_stock_products(clean: DataFrame) -> DataFrame:
    """Clean rows whose stock is low, as a table (repeats of an id kept)."""
    return (clean.where(F.col("stock_status") == "Low Stock")
                 .select("src_pos", "id", "title_clean", "stock_units"))


def first_clean_per_product(clean: DataFrame) -> DataFrame:
    """Each product id's clean row with the smallest source position."""
    return first_per_key(clean, "id", "src_pos")


def category_price_bucket_matrix(clean: DataFrame) -> DataFrame:
    """Products per (category, price bucket), with their mean non-null price."""
    firsts = first_clean_per_product(clean)
    return (firsts.groupBy("category", "price_bucket")
                  .agg(F.count("id").alias("n_products"),
                       mean_as_double(F.col("price")).alias("avg_price")))


def discount_summary(clean: DataFrame) -> DataFrame:
    """Products per (category, discount suggestion), with their mean non-null rating."""
    firsts = first_clean_per_product(clean)
    return (firsts.groupBy("category", "discount_suggestion")
                  .agg(F.count("id").alias("n_products"),
                       mean_as_double(F.col("rating_score")).alias("avg_rating")))


def low_stock_by_category(clean: DataFrame) -> DataFrame:
    """Low-stock and in-stock product counts and total stock per category."""
    firsts = first_clean_per_product(clean)
    return (firsts.groupBy("category")
                  .agg(F.count_if(F.col("stock_status") == "Low Stock").alias("n_low"),
                       F.count_if(F.col("stock_status") == "In Stock").alias("n_in_stock"),
                       F.sum("stock_units").cast("bigint").alias("total_units")))
