"""Jobs over landed API responses: the raw zone, typed parsing and the raw product file."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tillroll.functions.json import json_array
from tillroll.operators.common import stored
from tillroll.operators.drift import schema_drift
from tillroll.schemas import SNAPSHOTS
from tillroll.session import lake_dir, run_dir
from tillroll.sinks.files import write_bodies, write_document
from tillroll.sources import payloads as pl
from tillroll.sources import read_table
from tillroll.sources.arrays import array_elements
from tillroll.sources.fetch import AddressSource, read_addresses


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_payloads")


def land_payloads(payloads: DataFrame, raw_root: str, quarantine: str) -> DataFrame:
    """Land bodies unchanged under ``raw_root/entity=<e>/fetch_date=<d>`` and report per day.

    Each landed record keeps the body text exactly, as a JSON string field,
    so bodies with any characters survive.  Only the days present in the
    batch are replaced (dynamic partition overwrite), so a rerun for a day
    replaces its files and leaves other days alone.  Unreadable payloads are
    also listed, with id and status, under ``quarantine``.  Returns the
    per-day counts of the batch; no other day of the zone is read.
    """
    spark = payloads.sparkSession
    zoned = pl.to_raw_zone(payloads)
    # Range-partitioning on the folder keys (then the id) makes each task write
    # a few neighbouring day folders instead of one file per task in every
    # folder, and still spreads one busy day over several tasks.  The task
    # count is the configured shuffle parallelism, not left to AQE: one day
    # folder per file makes the write cost per folder, and a coalesced single
    # task would create every folder in turn.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (zoned.repartitionByRange(n, "entity", "fetch_date", "payload_id")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("entity", "fetch_date").json(raw_root))
    (pl.unreadable(payloads).repartitionByRange(n, "fetch_date", "payload_id")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("fetch_date").json(quarantine))
    return pl.landing_counts(zoned)


def read_raw_zone(spark: SparkSession, raw_root: str) -> DataFrame:
    """The landed payload records, read with the declared raw-zone schema."""
    return spark.read.schema(pl.RAW_ZONE).json(raw_root)


def land_raw_payloads(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Land every fetched body in the raw zone; per entity and day, what arrived and what was unreadable."""
    root = lake_dir(spark, lake)
    return land_payloads(_payloads(spark, folder), os.path.join(root, "raw"),
                         os.path.join(root, "quarantine", "payloads"))


def _parsed(spark: SparkSession, folder: str, entity: str, parse: Callable[[DataFrame], DataFrame],
            lake: str | None) -> DataFrame:
    """The parsed rows; how many payloads could not be read is published as ``unreadable/<entity>.json``."""
    payloads = _payloads(spark, folder)
    write_document(pl.unreadable_counts(payloads, entity), os.path.join(lake_dir(spark, lake), "unreadable", f"{entity}.json"))
    return parse(payloads)


def parse_product_payloads(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """One typed row per product element of the readable product payloads."""
    return _parsed(spark, folder, "products", pl.parse_products, lake)


def parse_cart_payloads(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """One row per cart element of the readable cart payloads, items nested."""
    return _parsed(spark, folder, "carts", pl.parse_carts, lake)


def parse_user_payloads(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """One row per user element of the readable user payloads."""
    return _parsed(spark, folder, "users", pl.parse_users, lake)


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and value types the landed bodies hold, since when, and whether the schemas expect them."""
    records = pl.objects(_payloads(spark, folder), "pos", "entity", "fetched_at")
    expected = {name: StructType([f for f in schema if f.name != "src_pos"]) for name, schema in SNAPSHOTS.items()}
    return schema_drift(records, expected)


def latest_readable_body(payloads: DataFrame, entity: str) -> DataFrame:
    """The body of the entity's latest readable payload (by fetch time, then id), one row."""
    ok = payloads.where((F.col("entity") == entity) & (F.col("status") == 200)
                        & json_array(F.col("body")).isNotNull())
    return ok.agg(F.max_by("body", F.struct("fetched_at", "payload_id")).alias("value")) \
             .where(F.col("value").isNotNull())


def read_raw_products(spark: SparkSession, path: str) -> DataFrame:
    """Read raw product files (each one JSON array) from any Hadoop filesystem path.

    A large file is read by many tasks.  The elements are typed with the declared
    product schema; unknown fields are kept in ``extra``.
    """
    return pl.raw_products(array_elements(spark, path))


def read_raw_zone_products(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Land the latest readable product body as the raw products file, then read it back typed."""
    path = run_dir(spark, lake, "raw_files/products")
    latest_readable_body(_payloads(spark, folder), "products").write.mode("overwrite").text(path)
    return read_raw_products(spark, path)


class FetchFailed(RuntimeError):
    """Raised when a document could not be fetched or is not one JSON array."""


def fetch_snapshots(spark: SparkSession, addresses: dict[str, str], lake: str | None = None,
                    source: type = AddressSource) -> DataFrame:
    """Fetch one document for each entity and keep it unchanged as ``raw/<entity>.json`` in the lake.

    Executors read every address once.  If any can't be read, or holds anything
    but one JSON array, ``FetchFailed`` names it and the earlier files stay as they
    were.  Returns (entity, n_records, body) from the files written.
    """
    fetched = stored(read_addresses(spark, addresses, source=source), "fetched")
    wrong = F.coalesce("error", F.when(json_array(F.col("body")).isNull(), F.lit("not one JSON array")))
    failed = fetched.select("entity", "address", wrong.alias("error")).where("error is not null").collect()
    if failed:
        raise FetchFailed("; ".join(f"{r.entity} from {r.address}: {r.error}" for r in failed))
    paths = {e: os.path.join(lake_dir(spark, lake), "raw", f"{e}.json") for e in addresses}
    write_bodies({path: fetched.where(F.col("entity") == e).select("body") for e, path in paths.items()})
    return read_snapshots(spark, paths)


def read_snapshots(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(entity, n_records, body) of raw files that hold one JSON array each, given by entity."""
    rows = spark.createDataFrame([], "entity string, n_records bigint, body string")
    for entity, path in paths.items():
        rows = rows.unionByName(spark.read.text(path, wholetext=True).select(
            F.lit(entity).alias("entity"), F.size(json_array(F.col("value"))).cast("bigint").alias("n_records"),
            F.col("value").alias("body")))
    return rows
