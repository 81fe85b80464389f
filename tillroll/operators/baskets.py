"""Market-basket analysis over the stored facts: product pairs, frequent sets, rules.

A cart's basket is the set of distinct products among its fact rows; reruns
that loaded a cart twice therefore change nothing.  Frequent sets are mined
with Spark's distributed FP-growth: each basket is sent, as its prefix of
frequent items, to at most one task per item group, so no basket emits all of
its item pairs and no item group's baskets are gathered on the driver.
Rules are derived from the frequent sets with joins, so the exact support and
confidence thresholds apply without any rounding inside the miner.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window, functions as F

_ITEMSET_SCHEMA = "items array<bigint>, n_carts bigint, support double"
_RULE_SCHEMA = ("antecedent array<bigint>, consequent bigint, confidence double, "
                "support double, lift double")


def baskets(fact: DataFrame) -> DataFrame:
    """One row per non-null cart id with its distinct product ids, ascending.

    Pairs of (cart, product) are deduplicated before grouping (map-side
    partial aggregation), so a cart's list holds each product once however
    many lines or reloads it had.  A cart whose rows all lack a product has an
    empty basket: it counts among all baskets but contains no set.
    """
    pairs = (fact.where(F.col("cart_id").isNotNull())
                 .select("cart_id", "product_id").distinct())
    return pairs.groupBy("cart_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("items"))


def _empty(basket_df: DataFrame, schema: str) -> DataFrame:
    return basket_df.sparkSession.createDataFrame([], schema)


def mine_sets(basket_df: DataFrame, min_count: float, n_baskets: int,
              partitions: int | None = None) -> DataFrame | None:
    """Every item set in at least ``min_count`` baskets, as ``items`` and ``n_carts``.

    FP-growth keeps sets in at least ceil(support * N) baskets.  The support
    handed to it sits half a basket below ``min_count``, so floating-point
    rounding in that product can never lose a set at the boundary; the exact
    count filter follows.  ``partitions`` sets how many item groups the
    conditional trees are split into (the input's partitioning by default).
    Returns None when no set can reach the count.
    """
    if n_baskets == 0 or min_count > n_baskets:
        return None
    support = min(max(min_count - 0.5, 0.0) / n_baskets, 1.0)
    miner = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0)
    if partitions:
        miner = miner.setNumPartitions(partitions)
    model = miner.fit(basket_df)
    return (model.freqItemsets
                 .where(F.col("freq") >= F.lit(min_count))
                 .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_carts")))


def product_pair_counts(fact: DataFrame, min_carts: int = 20) -> DataFrame:
    """Baskets holding each pair of different products, for pairs in at least ``min_carts``.

    A pair cannot be in more baskets than either product, so products in fewer
    than ``min_carts`` baskets go first; the others meet on their cart.
    """
    held = (fact.where(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull())
                .select("cart_id", "product_id").distinct())
    common = held.groupBy("product_id").count().where(F.col("count") >= min_carts).select("product_id")
    left = held.join(common, "product_id").select("cart_id", F.col("product_id").alias("product_a"))
    right = left.withColumnRenamed("product_a", "product_b")
    return (left.join(right, "cart_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_carts"))
                .where(F.col("n_carts") >= min_carts))


def frequent_itemsets(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every non-empty product set contained in at least ``min_support`` of all baskets."""
    basket_df = baskets(fact).cache()
    n_baskets = basket_df.count()
    sets = mine_sets(basket_df, min_support * n_baskets, n_baskets)
    if sets is None:
        return _empty(basket_df, _ITEMSET_SCHEMA)
    return sets.select("items", F.col("n_carts").cast("bigint").alias("n_carts"),
                       (F.col("n_carts") / F.lit(n_baskets)).alias("support"))


def rules_from_sets(sets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules S minus c => c for every frequent set S of two or more items and each c in S.

    Every subset of a frequent set is frequent, so the antecedent's and the
    consequent's counts are found by joining the sets to themselves on the
    item list; each join side holds one row per frequent set.
    """
    counts = sets.select("items", "n_carts")
    split = (sets.where(F.size("items") >= 2)
                 .select("items", "n_carts", F.explode("items").alias("consequent"))
                 .select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                         "consequent", F.col("n_carts").alias("n_set")))
    with_ante = split.join(
        counts.select(F.col("items").alias("antecedent"), F.col("n_carts").alias("n_ante")),
        "antecedent")
    with_cons = with_ante.join(
        counts.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("consequent"), F.col("n_carts").alias("n_cons")),
        "consequent")
    confidence = F.col("n_set") / F.col("n_ante")
    return (with_cons.where(confidence >= F.lit(min_confidence))
                     .select("antecedent", "consequent",
                             confidence.alias("confidence"),
                             (F.col("n_set") / F.lit(n_baskets)).alias("support"),
                             (confidence / (F.col("n_cons") / F.lit(n_baskets))).alias("lift")))


def association_rules(fact: DataFrame, min_support: float = 0.001,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules 'baskets with these products also hold that one' from frequent sets.

    For a frequent set S and each item c of it, the rule S minus c => c is kept
    when its confidence n(S) / n(S minus c) reaches ``min_confidence``; lift
    divides the confidence by the share of baskets that hold c.
    """
    basket_df = baskets(fact).cache()
    n_baskets = basket_df.count()
    sets = mine_sets(basket_df, min_support * n_baskets, n_baskets)
    if sets is None:
        return _empty(basket_df, _RULE_SCHEMA)
    return rules_from_sets(sets.cache(), n_baskets, min_confidence)


def basket_size_trend(fact: DataFrame) -> DataFrame:
    """Per order month: carts, and the mean, median and largest number of distinct products per cart.

    A cart's basket in a month is the set of distinct products among its
    lines of that month (a cart whose lines all lack a product has size 0).
    The exact median comes from the month's size histogram, a table with one
    row per month and basket size, so no month's carts are gathered in one
    task: the two middle positions are found from cumulative counts and
    their sizes averaged.
    """
    month = F.date_format("order_date", "yyyy-MM")
    sizes = (fact.where(F.col("cart_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("cart_id", month.alias("order_month"))
                 .agg(F.count_distinct("product_id").alias("size")))
    hist = sizes.groupBy("order_month", "size").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy("order_month").orderBy("size")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy("order_month"))
    placed = hist.select("order_month", "size", "n", running.alias("_cum"), total.alias("_total"))
    low = F.min(F.when(F.col("_cum") >= F.floor((F.col("_total") + 1) / 2), F.col("size")))
    high = F.min(F.when(F.col("_cum") >= F.floor(F.col("_total") / 2) + 1, F.col("size")))
    return placed.groupBy("order_month").agg(
        F.first("_total").cast("bigint").alias("n_carts"),
        (F.sum(F.col("size") * F.col("n")) / F.first("_total")).cast("double").alias("mean_products"),
        ((low + high) / 2).cast("double").alias("median_products"),
        F.max("size").cast("bigint").alias("max_products"))
