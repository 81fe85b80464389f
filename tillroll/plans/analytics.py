"""Analyses of the stored facts: market baskets, sketches, samples, segments,
recommendations and demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators import baskets, forecast, recommendations, sampling, segments, sketches
from tillroll.sources import read_table


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_fact")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_dim")


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_dim")


def product_pair_counts(spark: SparkSession, folder: str, min_carts: int = 20) -> DataFrame:
    return baskets.product_pair_counts(_fact(spark, folder), min_carts)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return baskets.frequent_itemsets(_fact(spark, folder), min_support)


def association_rules(spark: SparkSession, folder: str, min_support: float = 0.001,
                      min_confidence: float = 0.1) -> DataFrame:
    return baskets.association_rules(_fact(spark, folder), min_support, min_confidence)


def approx_buyers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_buyers_per_category(_fact(spark, folder), _products(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_fact(spark, folder), _products(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return sketches.approx_best_sellers(_fact(spark, folder), share)


def sample_order_facts(spark: SparkSession, folder: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    return sampling.stratified_sample(_fact(spark, folder), _products(spark, folder),
                                      fraction, seed)


def customer_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments as of the day after the latest stored order."""
    fact = _fact(spark, folder)
    as_of = F.date_add(fact.agg(F.max("order_date")).scalar(), 1)
    return segments.customer_segments(fact, _users(spark, folder), k, seed, as_of)


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return recommendations.product_recommendations(_fact(spark, folder), k)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.category_demand_forecast(_fact(spark, folder), _products(spark, folder))


def basket_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_size_trend(_fact(spark, folder))
