"""Warehouse jobs: dimension merges, fact loads, the category snapshot and table layout.

Each job reads the warehouse as it stood before the run from ``folder`` and
writes what it produces under a lake folder, never over the table it read
(overwriting a Parquet path from a plan that reads it can leave it empty).
Refused rows go to a quarantine folder beside the output, with a reason.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException

from tillroll.functions.dates import parse_run_ts, run_ts_col
from tillroll.operators import facts as fact_ops
from tillroll.operators import orders, warehouse
from tillroll.operators.changes import change_records, changed_rows
from tillroll.operators.layout import clustered
from tillroll.operators.products import enrich_products
from tillroll.operators.quality import GateFailed, foreign_key_violations, key_violations
from tillroll.operators.restore import restore_star_schema
from tillroll.plans import DEFAULT_RUN_TS
from tillroll.schemas import CATEGORY_SALES, WAREHOUSE
from tillroll.session import lake_dir, run_dir
from tillroll.sinks import write_json_records, write_parquet
from tillroll.sources import read_table
from tillroll.sources.payloads import parse_carts
from tillroll.sources.tables import table_path

PRODUCT_SUMS = "_product_sums"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_lines(read_table(spark, folder, "carts"), read_table(spark, folder, "products"))


def _line_keys(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The users and products that today's lines can name, read without pricing the lines."""
    return {"buyers": read_table(spark, folder, "carts").select(F.col("userId").alias("user_id")),
            "listed": read_table(spark, folder, "products").select(F.col("id").alias("product_id"))}


def _distinct_path(source: str, target: str) -> None:
    if os.path.normpath(source) == os.path.normpath(target):
        raise ValueError(f"refusing to overwrite the table being read: {target}")


def _dimension(spark: SparkSession, folder: str, name: str, warehouse_dir: str | None) -> DataFrame:
    """A dimension as it stood before the run: from the tables, or from an earlier load."""
    if warehouse_dir is None:
        return read_table(spark, folder, name)
    return spark.read.schema(WAREHOUSE[name]).parquet(os.path.join(warehouse_dir, name))


class FactPart(NamedTuple):
    """One place that holds stored facts, with the range of its cart ids and its largest order id."""
    path: str
    first_cart: int | None = None
    last_cart: int | None = None
    last_order: int | None = None


FACT_PARTS = "position int, path string, first_cart bigint, last_cart bigint, last_order bigint"


def fact_parts(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> list[FactPart]:
    """The places that together hold the stored facts: one table, then one part for each load."""
    if warehouse_dir is None:
        return [FactPart(table_path(folder, "order_fact"))]
    listed = spark.read.schema(FACT_PARTS).parquet(os.path.join(warehouse_dir, "_fact_parts"))
    return [FactPart(*r[1:]) for r in listed.orderBy("position").collect()]


def _read_parts(spark: SparkSession, parts: list[FactPart]) -> DataFrame:
    schema = WAREHOUSE["order_fact"]
    return spark.read.schema(schema).parquet(*[p.path for p in parts]) if parts else spark.createDataFrame([], schema)


def measured(spark: SparkSession, part: FactPart) -> FactPart:
    """The part with its figures, read from the facts unless they are known."""
    if part.last_order is not None:
        return part
    return FactPart(part.path, *_read_parts(spark, [part]).agg(F.min("cart_id"), F.max("cart_id"), F.max("order_id")).first())


def parts_holding(parts: list[FactPart], first_cart: int | None, last_cart: int | None) -> list[FactPart]:
    """The parts that may hold a cart of the given range of ids."""
    if first_cart is None:
        return []
    return [p for p in parts if p.first_cart is not None and p.first_cart <= last_cart and p.last_cart >= first_cart]


def stored_facts(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """All facts stored so far; with ``warehouse_dir`` those of that load and of all loads before it."""
    return _read_parts(spark, fact_parts(spark, folder, warehouse_dir))


def product_sums(spark: SparkSession, folder: str, out: str, previous: str | None = None) -> DataFrame:
    """Order and revenue sums per product over all facts up to the load in ``out``.

    Where the load before it, ``previous``, left its sums, only the new facts are read.
    """
    before = previous and os.path.join(previous, PRODUCT_SUMS)
    if not before or not _is_stored(spark, before):
        return fact_ops.product_sums(stored_facts(spark, folder, out))
    new = spark.read.schema(WAREHOUSE["order_fact"]).parquet(os.path.join(out, "order_fact"))
    return fact_ops.merge_product_sums(spark.read.parquet(before), fact_ops.product_sums(new))


def merged_product_dim(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                       clean: DataFrame | None = None, warehouse_dir: str | None = None):
    """The product dimension with the clean snapshot merged in (cleaned here unless given)."""
    if clean is None:
        clean = enrich_products(read_table(spark, folder, "products"))
    return warehouse.upsert_products(_dimension(spark, folder, "product_dim", warehouse_dir), clean,
                                     parse_run_ts(run_ts))


def merged_user_dim(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                    warehouse_dir: str | None = None):
    return warehouse.insert_new_users(_dimension(spark, folder, "user_dim", warehouse_dir),
                                      read_table(spark, folder, "users"), parse_run_ts(run_ts))


def upsert_product_dim(spark: SparkSession, folder: str, lake: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """Merge today's clean products into the product dimension, written to a new location."""
    out = out or run_dir(spark, lake, "warehouse/product_dim")
    _distinct_path(os.path.join(folder, "product_dim.parquet"), out)
    merged, rejected = merged_product_dim(spark, folder, run_ts)
    write_parquet(rejected, os.path.join(out, "_quarantine"))
    return write_parquet(merged, os.path.join(out, "table"))


def insert_new_users(spark: SparkSession, folder: str, lake: str | None = None,
                     run_ts: str = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """Add unseen users to the user dimension; over-long new rows are quarantined."""
    out = out or run_dir(spark, lake, "warehouse/user_dim")
    merged, rejected = merged_user_dim(spark, folder, run_ts)
    write_parquet(rejected, os.path.join(out, "_quarantine"))
    return write_parquet(merged, os.path.join(out, "table"))


def conform_order_lines(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Order lines coerced to the fact types with their refusal reasons; refused lines quarantined."""
    out = run_dir(spark, lake, "warehouse/conformed_lines")
    conformed = write_parquet(
        warehouse.conform_order_lines(_lines(spark, folder), read_table(spark, folder, "users")),
        os.path.join(out, "lines"))
    conformed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(out, "_quarantine"))
    return conformed


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids for today's lines, continuing after the largest stored order id."""
    lines = _lines(spark, folder).select("cart_src_pos", "item_pos")
    start = warehouse.max_order_id(read_table(spark, folder, "order_fact"))
    return warehouse.assign_order_ids(lines, start).select("cart_src_pos", "item_pos", "order_id")


def _new_facts(spark: SparkSession, folder: str, run_ts: str, idempotent: bool = False) -> tuple[DataFrame, DataFrame]:
    """The batch's new facts and its refused lines."""
    products = warehouse.product_keys_after_upsert(read_table(spark, folder, "product_dim"),
                                                   enrich_products(read_table(spark, folder, "products")))
    users, _ = merged_user_dim(spark, folder, run_ts)
    return warehouse.append_facts(read_table(spark, folder, "order_fact"), _lines(spark, folder), users, products,
                                  run_ts, idempotent=idempotent, **_line_keys(spark, folder))


def _load_facts(spark: SparkSession, folder: str, lake: str | None, run_ts: str,
                idempotent: bool) -> DataFrame:
    """Write the batch's new facts beside the stored ones and return both together."""
    out = run_dir(spark, lake, "warehouse/order_fact")
    new, rejected = _new_facts(spark, folder, parse_run_ts(run_ts), idempotent)
    write_parquet(rejected, os.path.join(out, "_quarantine"))
    return read_table(spark, folder, "order_fact").unionByName(write_parquet(new, os.path.join(out, "table")))


def append_order_facts(spark: SparkSession, folder: str, lake: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Append every valid line of the batch with new dense ids; no deduplication."""
    return _load_facts(spark, folder, lake, run_ts, idempotent=False)


def reload_order_facts_idempotent(spark: SparkSession, folder: str, lake: str | None = None,
                                  run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rerun-safe load: only lines of carts not yet stored are appended.

    The run date's category snapshot is replaced rather than appended again.
    """
    facts = _load_facts(spark, folder, lake, run_ts, idempotent=True)
    snapshot = fact_ops.category_sales(facts, merged_product_dim(spark, folder, run_ts)[0],
                                       parse_run_ts(run_ts))
    append_category_snapshot(snapshot, category_history(spark, lake), parse_run_ts(run_ts), mode="idempotent")
    return facts


def category_history(spark: SparkSession, lake: str | None = None) -> str:
    """The one place of the category sales history, shared by all jobs of a lake."""
    return os.path.join(lake_dir(spark, lake), "warehouse", "agg_category_sales")


def append_category_snapshot(snapshot: DataFrame, history: str, run_ts: str,
                             mode: str = "append") -> None:
    """Add a category snapshot to the history table, partitioned by report date.

    ``append`` adds rows even when the date is already present (reruns
    double it); ``idempotent`` replaces only that date's partition.
    """
    rows = snapshot.withColumn("created_at", run_ts_col(run_ts)).select(
        *[f.name for f in CATEGORY_SALES.fields])
    writer = rows.write.partitionBy("report_date")
    if mode == "idempotent":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(history)
    else:
        writer.mode("append").parquet(history)


def category_sales_snapshot(spark: SparkSession, folder: str, lake: str | None = None,
                            run_ts: str = DEFAULT_RUN_TS, history: str | None = None) -> DataFrame:
    """Summarise all stored facts by category, stamp the run date and append to the history."""
    run_ts = parse_run_ts(run_ts)
    history = history or category_history(spark, lake)
    snapshot = fact_ops.category_sales(read_table(spark, folder, "order_fact"),
                                       read_table(spark, folder, "product_dim"), run_ts)
    # This run's rows are kept apart too: a rerun on the same day adds equal ones to the history.
    own = write_parquet(snapshot, run_dir(spark, lake, "warehouse/category_snapshots"))
    append_category_snapshot(own, history, run_ts)
    return own.select("category", "total_orders", "total_revenue", "avg_order_value", "report_date")


def dedupe_rerun_facts(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Drop fact rows that reruns appended again, writing the cleaned table to a new location."""
    out = run_dir(spark, lake, "warehouse/order_fact_deduped")
    return write_parquet(warehouse.dedupe_rerun_facts(read_table(spark, folder, "order_fact")), out)


def rebuild_order_facts(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Rebuild a lost fact table from the landed cart bodies, at the prices of the days they were fetched."""
    out = run_dir(spark, lake, "warehouse/order_fact_rebuilt")
    facts, rejected = warehouse.rebuild_facts(
        parse_carts(read_table(spark, folder, "api_payloads"), "fetched_at"),
        read_table(spark, folder, "product_dim_history"), read_table(spark, folder, "user_dim"))
    write_parquet(rejected, os.path.join(out, "_quarantine"))
    return write_parquet(facts, os.path.join(out, "table"))


def restore_warehouse(spark: SparkSession, folder: str, lake: str | None = None,
                      as_of: str = "2024-10-01 00:00:00") -> DataFrame:
    """Put the star schema back to how it stood at ``as_of``, in a new location; returns its products.

    The tables read stay as they are, so a restore can itself be undone.
    """
    out = run_dir(spark, lake, "warehouse/restored")
    names = ["product_dim", "product_dim_history", "user_dim", "order_fact"]
    restored = restore_star_schema(*[read_table(spark, folder, name) for name in names], parse_run_ts(as_of))
    return {name: write_parquet(restored[name], os.path.join(out, f"{name}.parquet")) for name in names}["product_dim"]


def export_warehouse_changes(spark: SparkSession, folder: str, lake: str | None = None,
                             run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Write what today's load changes in the star schema as JSON records, for systems that follow it.

    Facts are only ever appended, so the stored ones are not compared.
    """
    run_ts = parse_run_ts(run_ts)
    products, _ = merged_product_dim(spark, folder, run_ts)
    users, _ = merged_user_dim(spark, folder, run_ts)
    facts, _ = _new_facts(spark, folder, run_ts)
    appended = facts.select(F.col("order_id").alias("row_key"), F.lit("insert").alias("change"), F.struct("*").alias("record"))
    changes = [change_records(changed_rows(read_table(spark, folder, "product_dim"), products, "product_id"), "product_dim"),
               change_records(changed_rows(read_table(spark, folder, "user_dim"), users, "user_id"), "user_dim"),
               change_records(appended, "order_fact")]
    return write_json_records(reduce(DataFrame.unionByName, changes), run_dir(spark, lake, "exports/warehouse_changes"))


NULL_MONTH = "__null__"


def layout_order_facts(spark: SparkSession, folder: str, lake: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Rewrite the facts partitioned by order month, sorted by user and product within files.

    Range partitioning on (month, user, product) spreads a busy month over
    several tasks, each writing sorted files for the months in its range; a
    null order date lands in the '__null__' partition.
    """
    out = out or run_dir(spark, lake, "warehouse/order_fact_by_month")
    fact = read_table(spark, folder, "order_fact")
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit(NULL_MONTH))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["order_month", "user_id", "product_id"]
    (fact.withColumn("order_month", month)
         .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
         .write.mode("overwrite").partitionBy("order_month").parquet(out))
    return read_fact_layout(spark, out)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned fact layout back, the '__null__' month as null."""
    laid = spark.read.parquet(path)
    month = F.when(F.col("order_month") != NULL_MONTH, F.col("order_month").cast("string"))
    return laid.select(*[F.col(f.name) for f in WAREHOUSE["order_fact"].fields],
                       month.alias("order_month"))


def cluster_order_facts(spark: SparkSession, folder: str, lake: str | None = None,
                        files: int | None = None) -> DataFrame:
    """Rewrite the facts so that a look-up by date, by user or by product alone skips most files.

    The month layout serves dates and users; there, one product's orders lie in
    every file.  ``files`` defaults to the session's shuffle partitions.
    """
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = read_table(spark, folder, "order_fact")
    return write_parquet(clustered(fact, ["order_date", "user_id", "product_id"], files),
                         run_dir(spark, lake, "warehouse/order_fact_clustered"), mode="errorifexists")


def _is_stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def init_star_schema(spark: SparkSession, folder: str, lake: str | None = None,
                     location: str | None = None) -> DataFrame:
    """Create the four typed warehouse tables where absent; existing ones stay untouched.

    A table that ``folder`` already stores counts as existing, unless the
    warehouse's own ``location`` is given.  Returns one row per table: its
    location, whether it was created now and its row count.
    """
    own = location or os.path.join(lake_dir(spark, lake), "warehouse", "star")
    tables = []
    for name, schema in WAREHOUSE.items():
        places = [os.path.join(own, name)] if location else [table_path(folder, name), os.path.join(own, name)]
        path = next((p for p in places if _is_stored(spark, p)), None)
        created = path is None
        if created:
            path = places[-1]
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        tables.append(spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("location"), F.lit(created).alias("created"), "n_rows"))
    return reduce(DataFrame.unionByName, tables)


def load_star_schema(spark: SparkSession, folder: str, lake: str | None = None,
                     run_ts: str = DEFAULT_RUN_TS, out: str | None = None,
                     lines: DataFrame | None = None, clean: DataFrame | None = None,
                     warehouse_dir: str | None = None, idempotent: bool = False) -> DataFrame:
    """Load today's products, users and lines together; every check passes before any write.

    The dimensions are written anew; of the facts only today's, as one more part
    beside those stored before, which stay as they are.  ``warehouse_dir`` names
    an earlier load to continue from instead of the tables in ``folder``.

    Checks: unique non-null keys in both dimensions and among the new facts,
    and no new fact whose user or product is missing.  Any violation raises
    ``GateFailed`` and nothing is written.  Returns one row per table with its row counts.
    ``lines`` and ``clean`` take already written order lines and clean
    products (as the daily run has them), so they are not derived again.
    With ``idempotent`` lines of carts already stored are skipped; of the stored
    facts only the parts whose range of cart ids meets today's are read for that.
    """
    run_ts = parse_run_ts(run_ts)
    out = out or run_dir(spark, lake, "warehouse/star")
    products, product_rejects = merged_product_dim(spark, folder, run_ts, clean, warehouse_dir)
    users, user_rejects = merged_user_dim(spark, folder, run_ts, warehouse_dir)
    parts = [measured(spark, p) for p in fact_parts(spark, folder, warehouse_dir)]
    # Stage the new dimensions once, so the fact load, the checks and the final
    # write all read the same rows.  The new facts are read from their numbered copy.
    stage = os.path.join(out, "_staging")
    products = write_parquet(products, os.path.join(stage, "product_dim"))
    users = write_parquet(users, os.path.join(stage, "user_dim"))
    keys = _line_keys(spark, folder) if lines is None else {}
    lines = _lines(spark, folder) if lines is None else lines
    near = parts_holding(parts, *lines.agg(F.min("cart_id"), F.max("cart_id")).first()) if idempotent else []
    facts, fact_rejects = warehouse.append_facts(_read_parts(spark, near), lines, users, products, run_ts, idempotent=idempotent,
                                                 start=max((p.last_order or 0 for p in parts), default=0), **keys)
    problems = (key_violations(products, "product_id", "product_dim")
                .unionByName(key_violations(users, "user_id", "user_dim"))
                .unionByName(key_violations(facts, "order_id", "order_fact")))
    dangling = foreign_key_violations(facts, [("user_id", users, "user_id"),
                                              ("product_id", products, "product_id")])
    if problems.limit(1).count() or dangling.limit(1).count():
        raise GateFailed("star schema load refused: key checks failed")
    for name, df, rejects in (("product_dim", products, product_rejects),
                              ("user_dim", users, user_rejects),
                              ("order_fact", facts, fact_rejects)):
        write_parquet(rejects, os.path.join(out, "_quarantine", name))
        write_parquet(df, os.path.join(out, name))
    parts.append(measured(spark, FactPart(os.path.join(out, "order_fact"))))
    spark.createDataFrame([(i, *p) for i, p in enumerate(parts)], FACT_PARTS).coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(out, "_fact_parts"))
    return _load_summary(spark, folder, out, warehouse_dir)


def _load_summary(spark: SparkSession, folder: str, out: str, warehouse_dir: str | None) -> DataFrame:
    """Rows before, after and refused per loaded table."""
    def stored(name: str, place: str | None) -> DataFrame:
        if name == "order_fact":
            return stored_facts(spark, folder, place)
        return _dimension(spark, folder, name, place)
    parts = []
    for name in ("product_dim", "user_dim", "order_fact"):
        before = stored(name, warehouse_dir).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("n_before"))
        after = stored(name, out).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("n_after"))
        refused = spark.read.parquet(os.path.join(out, "_quarantine", name)).agg(
            F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("n_rejected"))
        parts.append(before.unionByName(after).unionByName(refused).withColumn("table_name", F.lit(name)))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (stacked.groupBy("table_name").pivot("kind", ["n_before", "n_after", "n_rejected"])
                   .agg(F.first("n")))
