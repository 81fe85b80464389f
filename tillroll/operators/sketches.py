"""Approximate summaries of the stored facts that stay cheap at any scale.

Each estimate is built from mergeable partial summaries: a map task reduces
its rows to a bounded summary per group, only summaries cross the shuffle, and
the reduce side merges them.  No group's rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# log2 of the number of HyperLogLog registers: 2^14 registers give a relative
# standard error of about 0.8%, and a sketch of a few kilobytes at most.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: the rank error is at most 1/QUANTILE_ACCURACY
# of the group's row count.
QUANTILE_ACCURACY = 10000


def approx_buyers_per_category(fact: DataFrame, product_dim: DataFrame,
                               lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers and exact line count per product category.

    Facts are reduced per product to a line count and a HyperLogLog sketch of
    its buyers (partial aggregation, map side); only one sketch per product
    meets the dimension join, and the per-category estimate is the union of its
    products' sketches.  A hot product or user therefore never skews a task.
    """
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("_buyers"))
    joined = per_product.join(product_dim.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_buyers")).cast("bigint").alias("approx_buyers"),
        F.sum("_n").cast("bigint").alias("n_lines"))


def approx_amount_quantiles(fact: DataFrame, product_dim: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile line amount per category.

    ``percentile_approx`` keeps a mergeable quantile summary per category and
    map task; summaries, not amounts, are shuffled.  The dimension side of the
    join is one narrow row per product, so the optimizer broadcasts it when it
    fits under the broadcast threshold and shuffles both sides otherwise.
    """
    amounts = (fact.where(F.col("total_amount").isNotNull())
                   .select("product_id", F.col("total_amount").cast("double").alias("_amount")))
    joined = amounts.join(product_dim.select("product_id", "category"), "product_id")
    qs = F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"), qs.alias("_q"))
    return grouped.select(
        "category", "n_lines",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_best_sellers(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products each holding at least ``share`` of all positive units.

    Units are summed per product, within each map task first, so that the
    shuffle carries one row per product and task and the figures are exact.
    Lines without a product count towards the total only.
    """
    units = (fact.where(F.col("quantity") > 0).groupBy("product_id")
                 .agg(F.sum("quantity").cast("bigint").alias("approx_units")))
    total = units.agg(F.coalesce(F.sum("approx_units"), F.lit(0))).scalar()
    return units.where(F.col("product_id").isNotNull() & (F.col("approx_units") >= F.lit(share) * total))
