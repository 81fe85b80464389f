"""Repeatable row samples of the stored facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_MANTISSA = (1 << 53) - 1


def unit_hash(seed: int, *cols: Column) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the seed and the key.

    Unlike ``rand(seed)``, whose stream depends on how rows fall into
    partitions, this value is the same for a row on every run, however the
    input is split and however often a lost task is recomputed.
    """
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(fact: DataFrame, product_dim: DataFrame, fraction: float = 0.01,
                      seed: int = 42, fractions: dict[str, float] | None = None) -> DataFrame:
    """Keep each fact row independently with its category's probability.

    Every category is sampled at ``fraction`` unless ``fractions`` names a rate
    for it.  A row's fate is decided by a hash of its ``order_id`` and the seed,
    so the same seed and input give the same sample.  With one rate for all
    categories the test runs before the join and only kept rows meet the
    dimension; with per-category rates the join comes first.  Kept rows keep
    their columns unchanged and gain the product's category (null when the
    product has no dimension row).
    """
    categories = product_dim.select("product_id", "category")
    draw = unit_hash(seed, F.col("order_id"))
    if not fractions:
        kept = fact.where(draw < F.lit(fraction))
        return kept.join(categories, "product_id", "left").select(*fact.columns, "category")
    rates = F.create_map(*[F.lit(v) for kv in fractions.items() for v in kv])
    joined = fact.join(categories, "product_id", "left")
    rate = F.coalesce(F.element_at(rates, F.col("category")), F.lit(fraction))
    return joined.where(draw < rate).select(*fact.columns, "category")
