"""Today's snapshots against the stored warehouse: what moved since the last load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions import nan_to_null
from tillroll.operators.common import first_per_key, null_safe_differs
from tillroll.operators.warehouse import money_2dp


def price_changes(products: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Stored products whose price differs from today's latest price (rounded half up to cents).

    Today's price of an id is that of its row with the largest src_pos; an id
    whose latest price is missing is skipped.  A missing stored price counts
    as different.  ``change_pct`` is null when the stored price is 0 or missing.
    """
    latest = first_per_key(products.select("id", "src_pos", nan_to_null(F.col("price")).alias("price")),
                           "id", "src_pos", ["price"], last=True)
    today = latest.where(F.col("price").isNotNull()).select(
        F.col("id").alias("product_id"), money_2dp(F.col("price"), "decimal(18,2)").alias("new_price"))
    stored = product_dim.select("product_id", F.col("price").alias("old_price"))
    moved = stored.join(today, "product_id").where(null_safe_differs(F.col("old_price"), F.col("new_price")))
    pct = F.when(F.col("old_price") != 0,
                 (F.col("new_price") - F.col("old_price")).cast("double") * 100.0
                 / F.col("old_price").cast("double"))
    return moved.select("product_id", "old_price", "new_price", pct.alias("change_pct"))


def user_city_changes(users: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Stored users whose latest snapshot city differs (null-safe, exact text) from the stored one."""
    latest = first_per_key(users.select("id", "src_pos", F.col("address.city").alias("new_city")),
                           "id", "src_pos", ["new_city"], last=True)
    joined = user_dim.select("user_id", F.col("city").alias("stored_city")).join(
        latest.withColumnRenamed("id", "user_id"), "user_id")
    return (joined.where(null_safe_differs(F.col("stored_city"), F.col("new_city")))
                  .select("user_id", "stored_city", "new_city"))


def _first_copy(rows: DataFrame, order: Column, amount: Column, prefix: str) -> DataFrame:
    """Lines and amount of each cart's first copy, the one with the smallest ``order``."""
    copies = (rows.where(F.col("cart_id").isNotNull()).groupBy("cart_id", order.alias("_copy"))
                  .agg(F.struct(F.count(F.lit(1)).alias("lines"), amount.cast("decimal(22,2)").alias("amount")).alias("_sums")))
    # Most carts have one copy: comparing them before they are moved would only hold every cart twice in a task.
    return (copies.repartition("cart_id").groupBy("cart_id").agg(F.min_by("_sums", "_copy").alias("_sums"))
                  .select("cart_id", F.col("_sums.lines").alias(f"{prefix}_lines"),
                          F.col("_sums.amount").alias(f"{prefix}_amount")))


def reconcile_carts(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Each cart's first stored load against its first copy in today's lines.

    Each side is read once and reduced to one row per cart before the full
    outer join, so the join moves one small row per cart.  Facts without a
    cart id cannot be matched and are left out.
    """
    stored = _first_copy(fact, F.to_date("created_at"), F.sum("total_amount"), "stored")
    today = _first_copy(lines, F.col("cart_src_pos"), F.round(F.sum("total_amount"), 2), "today")
    both = stored.join(today, "cart_id", "full_outer")
    status = (F.when(F.col("today_lines").isNull(), "missing_today")
               .when(F.col("stored_lines").isNull(), "new_today")
               .when((F.col("stored_lines") == F.col("today_lines"))
                     & F.col("stored_amount").eqNullSafe(F.col("today_amount")), "same")
               .otherwise("changed"))
    return both.select("cart_id", "stored_lines", "stored_amount", "today_lines", "today_amount",
                       status.alias("status"))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from the row of ``before`` with their key.

    ``change`` is 'insert' or 'update' and ``record`` the whole row.  Two nulls are
    equal.  Both tables have the same columns and unique keys that are never null.
    """
    old = before.select(F.col(key).alias("_key"), F.struct(*after.columns).alias("_old"))
    new = after.select(F.col(key).alias("row_key"), F.struct(*after.columns).alias("record"))
    return (new.join(old, F.col("row_key") == F.col("_key"), "left")
            .where(null_safe_differs(F.col("record"), F.col("_old")))
            .select("row_key", F.when(F.col("_key").isNull(), "insert").otherwise("update").alias("change"), "record"))


def change_records(changed: DataFrame, table: str) -> DataFrame:
    """Changed rows of a table in the form that is common to all tables, each row as a JSON object."""
    return changed.select(F.lit(table).alias("table_name"), "row_key", "change", F.to_json("record", {
        "ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("record"))
