"""Star-schema maintenance as DataFrame jobs: merges, inserts, appends and key checks.

Plain Parquet has no MERGE, keys or sequences, so each operation returns the
table's new contents (and the rows it refused, with a reason); the caller
writes them to a location other than the one it read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions.dates import order_date, run_ts_col
from tillroll.functions.labels import high_rated
from tillroll.operators.asof import values_on_days
from tillroll.operators.common import absent_keys, first_per_key
from tillroll.operators.ranking import global_rank
from tillroll.schemas import ORDER_FACT, PRODUCT_DIM, USER_DIM

FACT_MONEY = "decimal(10,2)"
MONEY_LIMIT = 10 ** 8          # decimal(10,2) holds magnitudes below 10^8
SCORE_LIMIT = 10               # decimal(3,2) holds magnitudes below 10


def money_2dp(value: Column, dtype: str = FACT_MONEY) -> Column:
    """Round half up to two places; doubles go through their exact decimal first."""
    return F.round(value.cast("decimal(38,10)"), 2).cast(dtype)


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first check that holds, else null."""
    expr = None
    for cond, label in checks:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def split_rejects(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reject_reason", reason)
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def split_product_rows(clean: DataFrame, title_limit: int = 255) -> tuple[DataFrame, DataFrame]:
    """Clean product rows the dimension accepts, and the refused ones with a reason."""
    price_2dp = F.round(F.col("price").cast("decimal(38,10)"), 2)
    score_2dp = F.round(F.col("rating_score").cast("decimal(38,10)"), 2)
    reason = first_reason([
        (F.col("price").isNull(), "null_price"),
        (F.col("rating_score").isNull(), "null_score"),
        (F.col("title_clean").isNull(), "null_title"),
        (F.length("title_clean") > title_limit, "title_too_long"),
        (F.abs(price_2dp) >= MONEY_LIMIT, "price_overflow"),
        (F.abs(score_2dp) >= SCORE_LIMIT, "score_overflow"),
    ])
    accepted, rejected = split_rejects(clean, reason)
    return accepted, rejected


def upsert_products(target: DataFrame, clean: DataFrame, run_ts: str,
                    title_limit: int = 255) -> tuple[DataFrame, DataFrame]:
    """Merge clean products into the product dimension; returns (merged, rejected).

    New keys take their fixed columns from their first accepted row (smallest
    src_pos) and price and score from their last; existing keys refresh only
    price and score, from their last accepted row.  Nothing is deleted, and
    stale buckets and flags stay as they are.  The batch is reduced to one
    row per key before the full outer join.
    """
    accepted, rejected = split_product_rows(clean, title_limit)
    fixed = F.struct("title_clean", "category", "price_bucket", "rating_count",
                     F.col("rating_score").alias("first_score"))
    moving = F.struct("price", "rating_score")
    batch = accepted.groupBy(F.col("id").alias("product_id")).agg(
        F.min_by(fixed, "src_pos").alias("_first"), F.max_by(moving, "src_pos").alias("_last"))
    t = target.alias("t")
    b = batch.alias("b")
    merged = t.join(b, F.col("t.product_id") == F.col("b.product_id"), "full_outer")
    existing = F.col("t.product_id").isNotNull()
    in_batch = F.col("b.product_id").isNotNull()
    new_price = money_2dp(F.col("b._last.price"))
    new_score = money_2dp(F.col("b._last.rating_score"), "decimal(3,2)")

    def keep(name: str, fresh: Column) -> Column:
        return F.when(existing, F.col(f"t.{name}")).otherwise(fresh)

    out = merged.select(
        F.coalesce(F.col("t.product_id"), F.col("b.product_id")).alias("product_id"),
        keep("title", F.col("b._first.title_clean")).alias("title"),
        keep("category", F.col("b._first.category")).alias("category"),
        F.when(in_batch, new_price).otherwise(F.col("t.price")).alias("price"),
        keep("price_bucket", F.col("b._first.price_bucket")).alias("price_bucket"),
        F.when(in_batch, new_score).otherwise(F.col("t.rating_score")).alias("rating_score"),
        keep("rating_count", F.col("b._first.rating_count")).alias("rating_count"),
        keep("high_rated", high_rated(F.col("b._first.first_score"))).alias("high_rated"),
        keep("created_at", run_ts_col(run_ts)).alias("created_at"),
    )
    return _conform(out, PRODUCT_DIM), rejected


def product_keys_after_upsert(target: DataFrame, clean: DataFrame, title_limit: int = 255) -> DataFrame:
    """The product ids the dimension holds once ``clean`` is merged in (may repeat).

    The same key set as the merged table's, without the merge itself: a fact
    load that only checks product keys needs no full outer join.
    """
    accepted, _ = split_product_rows(clean, title_limit)
    return target.select("product_id").unionByName(accepted.select(F.col("id").alias("product_id")))


def insert_new_users(target: DataFrame, users: DataFrame, run_ts: str,
                     limits: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Add users never seen before; returns (user dimension, rejected new rows).

    Each id's first snapshot row (smallest src_pos) is its only candidate,
    and ids already stored are ignored even when their city or email changed.
    """
    limits = limits or {"username": 100, "email": 150, "city": 100}
    firsts = first_per_key(users.select("id", "src_pos", "username", "email",
                                        F.col("address.city").alias("city")),
                           "id", "src_pos")
    fresh = (firsts.join(target.select(F.col("user_id").alias("id")), "id", "left_anti")
                   .select(F.col("id").alias("user_id"), "username", "email", "city",
                           F.lit("N/A").alias("state"), run_ts_col(run_ts).alias("created_at")))
    reason = first_reason([(F.length(col) > n, f"{col}_too_long") for col, n in limits.items()])
    accepted, rejected = split_rejects(fresh, reason)
    return _conform(target, USER_DIM).unionByName(_conform(accepted, USER_DIM)), rejected


def conform_order_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Each order line coerced to the fact table's money type, with why it would be refused."""
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("_known", F.lit(True))
    unit = F.round(F.col("unit_price"), 2)
    total = F.round(F.col("total_amount"), 2)
    flagged = lines.join(known, "user_id", "left")
    reason = first_reason([
        (F.col("user_id").isNull(), "null_user"),
        (F.col("_known").isNull(), "unknown_user"),
        (F.col("quantity").isNull(), "null_quantity"),
        (F.col("unit_price").isNull(), "null_price"),
        (F.col("order_date").isNull(), "bad_date"),
        (F.abs(total) >= MONEY_LIMIT, "amount_overflow"),
    ])
    return flagged.select(
        "cart_src_pos", "item_pos",
        F.when(F.abs(unit) < MONEY_LIMIT, unit.cast(FACT_MONEY)).alias("unit_price"),
        F.when(F.abs(total) < MONEY_LIMIT, total.cast(FACT_MONEY)).alias("total_amount"),
        "order_date", reason.alias("reject_reason"))


def assign_order_ids(lines: DataFrame, start: Column | int) -> DataFrame:
    """Dense increasing ids start+1 .. start+n in (cart_src_pos, item_pos) order.

    Uses the distributed global rank, so the ids do not depend on
    partitioning and no step funnels the lines through one task.
    """
    ranked = global_rank(lines, [F.col("cart_src_pos"), F.col("item_pos")], "_rank")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn("order_id", (start_col + F.col("_rank")).cast("bigint")).drop("_rank")


def max_order_id(fact: DataFrame) -> Column:
    """The largest stored order id (0 when empty), as a scalar subquery."""
    return fact.agg(F.coalesce(F.max("order_id"), F.lit(0)).cast("bigint")).scalar()


def _fact_reason() -> Column:
    """Reject reason of a batch line flagged with ``_no_user_id`` and ``_no_product_id``."""
    return first_reason([
        (F.col("user_id").isNull(), "null_user"),
        (F.col("_no_user_id"), "unknown_user"),
        (F.col("product_id").isNull() | F.col("_no_product_id"), "unknown_product"),
        (F.col("quantity").isNull(), "null_quantity"),
        (F.col("unit_price").isNull(), "null_price"),
        (F.col("order_date").isNull(), "bad_date"),
        (F.abs(F.round(F.col("total_amount"), 2)) >= MONEY_LIMIT, "amount_overflow"),
        (F.abs(F.round(F.col("unit_price"), 2)) >= MONEY_LIMIT, "price_overflow"),
    ])


def append_facts(target: DataFrame, lines: DataFrame, user_dim: DataFrame, product_dim: DataFrame,
                 run_ts: str, idempotent: bool = False, start: int | None = None,
                 buyers: DataFrame | None = None, listed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append valid batch lines to the fact table with new dense ids; returns (facts, rejected).

    The stored facts are read for their largest id only (and their cart ids with
    ``idempotent``); the caller appends the new rows to them.  A caller that knows the
    largest id gives it as ``start``.  ``buyers`` (user_id) and ``listed`` (product_id)
    hold at least the users and products of the lines; lines that are not written yet
    need not be priced once more to list them then.

    By default every accepted line is appended, even if it was loaded before.
    With ``idempotent`` lines of carts already stored are skipped, so running
    the same batch again adds nothing.

    Appended and refused lines go through a single global numbering, in which
    appended lines come first and take ranks 1..n in the order of (cart_src_pos,
    item_pos).  The numbered lines are written once, so the new facts and the refused
    lines are both read from that one copy and the batch is priced and checked only
    once.  Only refused lines keep all their columns there.
    """
    flagged = (lines.join(absent_keys(lines if listed is None else listed, "product_id", product_dim), "product_id", "left")
                    .join(absent_keys(lines if buyers is None else buyers, "user_id", user_dim), "user_id", "left")
                    .withColumn("reject_reason", _fact_reason()))
    is_refused = F.col("reject_reason").isNotNull()
    checked = flagged.select(
        "cart_src_pos", "item_pos", "cart_id", "user_id", "product_id", "quantity",
        *[F.when(~is_refused, money_2dp(F.col(c))).alias(c) for c in ("unit_price", "total_amount")], "order_date",
        F.when(is_refused, F.struct(*lines.columns, "reject_reason")).alias("_refused"))
    is_refused = F.col("_refused").isNotNull()
    if idempotent:
        stored_carts = target.select("cart_id").distinct().withColumn("_stored", F.lit(True))
        checked = checked.join(stored_carts, "cart_id", "left").where(is_refused | F.col("_stored").isNull()).drop("_stored")
    ranked = global_rank(checked, [is_refused, F.col("cart_src_pos"), F.col("item_pos")], "_rank")
    start = max_order_id(target) if start is None else F.lit(start)
    facts = ranked.where(~is_refused).select(
        (start + F.col("_rank")).cast("bigint").alias("order_id"), "cart_id", "user_id", "product_id", "quantity",
        "unit_price", "total_amount", "order_date", run_ts_col(run_ts).alias("created_at"))
    return _conform(facts, ORDER_FACT), ranked.where(is_refused).select("_refused.*")


def rebuild_facts(carts: DataFrame, prices: DataFrame, user_dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact table made anew from landed carts; returns (facts, rejected).

    ``carts`` are parsed cart bodies with their ``fetched_at``, ``prices`` the stored
    versions of the product dimension.  Of each cart id the first listing by fetch
    time counts, so retried fetches add nothing.  A line is priced as the product
    was on the day of the fetch; order ids run from 1 in the order of the fetches.
    """
    listed = carts.where(F.col("id").isNotNull()).withColumn("_at", F.struct("fetched_at", "payload_id", "cart_pos"))
    items = (first_per_key(listed, "id", "_at", ["user_id", "date", "items", "_at"])
             .select(F.col("id").alias("cart_id"), "user_id", order_date(F.col("date")).alias("order_date"), "_at.*",
                     F.posexplode("items").alias("item_pos", "item"))
             .select("*", "item.product_id", "item.quantity", F.to_date("fetched_at").alias("day")).drop("item"))
    priced = values_on_days(items.where("product_id IS NOT NULL"), prices.where("price IS NOT NULL").withColumn("day", F.to_date("loaded_at")),
                            "product_id", "day", "price", ["loaded_at", "version_id"])
    users_known = user_dim.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    lines = (items.join(priced, ["product_id", "day"], "left").join(users_known, "user_id", "left")
             .withColumn("total", F.col("price") * F.col("quantity").cast("decimal(10,0)")))
    reason = first_reason([
        (F.col("user_id").isNull(), "null_user"),
        (F.col("_user_known").isNull(), "unknown_user"),
        (F.col("price").isNull(), "no_price"),
        (F.col("quantity").isNull(), "null_quantity"),
        (F.col("order_date").isNull(), "bad_date"),
        (F.abs("total") >= MONEY_LIMIT, "amount_overflow"),
    ])
    lines = lines.withColumn("reject_reason", reason)
    ranked = global_rank(lines, [F.col("reject_reason").isNotNull(), F.col("fetched_at"), F.col("payload_id"),
                                 F.col("cart_pos"), F.col("item_pos")], "order_id")
    facts = ranked.where("reject_reason IS NULL").select(
        "order_id", "cart_id", "user_id", "product_id", "quantity", F.col("price").alias("unit_price"),
        F.col("total").alias("total_amount"), "order_date", F.col("fetched_at").alias("created_at"))
    rejected = ranked.where("reject_reason IS NOT NULL").select(
        "payload_id", "cart_pos", "item_pos", "cart_id", "user_id", "product_id", "quantity", "order_date", "reject_reason")
    return _conform(facts, ORDER_FACT), rejected


def dedupe_rerun_facts(fact: DataFrame) -> DataFrame:
    """Keep each cart's lines from its first load date only; null carts are kept.

    Load dates are counted per cart first.  Only the few carts with a second
    load are joined back to the facts, to drop their later lines.
    """
    days = fact.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.min(F.to_date("created_at")).alias("_first_load"), F.max(F.to_date("created_at")).alias("_last_load"))
    reruns = days.where(F.col("_last_load") > F.col("_first_load")).withColumnRenamed("cart_id", "_cart")
    later = (F.col("cart_id") == F.col("_cart")) & (F.to_date("created_at") > F.col("_first_load"))
    return fact.join(reruns, later, "left_anti")
