"""The star schema as it stood at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.functions.dates import run_ts_col


def _existing(dim: DataFrame, key: str, facts: DataFrame, as_of) -> DataFrame:
    """Rows created by then, and those that a fact refers to."""
    used = facts.select(F.col(key).alias("_used")).where("_used IS NOT NULL").distinct()
    return (dim.join(used, F.col(key) == F.col("_used"), "left")
            .where((F.col("created_at") <= as_of) | F.col("_used").isNotNull()).drop("_used"))


def restore_star_schema(product_dim: DataFrame, versions: DataFrame, user_dim: DataFrame, fact: DataFrame,
                        as_of: str) -> dict[str, DataFrame]:
    """The four tables by name, without anything loaded after ``as_of``.

    Dimension rows that a remaining fact refers to stay even if they are younger, so
    that no reference breaks.  Products get back the price and score of their last
    version by then, nulls included; without one, those of their first version; and
    without any version they keep what they have.  Rows without a load time go,
    unless a fact refers to them.  Restoring the result again changes nothing.
    """
    then = run_ts_col(as_of)
    facts = fact.where(F.col("created_at") <= then)
    written, values = F.struct("loaded_at", "version_id"), F.struct("price", "rating_score")
    by_then = versions.groupBy(F.col("product_id").alias("_versioned")).agg(F.coalesce(
        F.max_by(values, F.when(F.col("loaded_at") <= then, written)), F.min_by(values, written)).alias("_then"))
    products = _existing(product_dim, "product_id", facts, then).join(by_then, F.col("product_id") == F.col("_versioned"), "left")
    return {
        "product_dim": products.select(*[
            F.when(F.col("_then").isNotNull(), F.col(f"_then.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("price", "rating_score") else F.col(c) for c in product_dim.columns]),
        "product_dim_history": versions.where(F.col("loaded_at") <= then),
        "user_dim": _existing(user_dim, "user_id", facts, then),
        "order_fact": facts,
    }
