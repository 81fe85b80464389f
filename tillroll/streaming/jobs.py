"""Streaming jobs: order lines, running totals, deduplication, upserts and landing."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.dates import parse_run_ts
from tillroll.operators import metrics, orders
from tillroll.operators.products import enrich_products
from tillroll.operators.warehouse import split_product_rows, upsert_products
from tillroll.schemas import PRODUCT_DIM
from tillroll.sources import payloads as pl

Trigger = dict


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the files arriving under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _start(writer, checkpoint: str, trigger: Trigger | None, name: str) -> StreamingQuery:
    return (writer.option("checkpointLocation", checkpoint).queryName(name)
                  .trigger(**(trigger or {"availableNow": True})).start())


# --- numbered versions with commit markers ---------------------------------

_COMMITS = "_commits"


def _committed(spark: SparkSession, root: str) -> list[int]:
    try:
        marks = spark.read.schema("batch_id bigint").parquet(os.path.join(root, _COMMITS))
    except AnalysisException:
        return []
    return sorted(r.batch_id for r in marks.distinct().collect())


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version number (below ``before`` when given)."""
    ids = [i for i in _committed(spark, root) if before is None or i < before]
    return ids[-1] if ids else None


def read_latest_version(spark: SparkSession, root: str, part: str = "table",
                        schema: StructType | None = None) -> DataFrame | None:
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(root, part, f"v={version}"))


def _commit(spark: SparkSession, root: str, batch_id: int) -> None:
    (spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
          .write.mode("append").parquet(os.path.join(root, _COMMITS)))


def _versioned(root: str, write: Callable[[DataFrame, int, str], None]):
    """A foreachBatch function writing version ``batch_id`` and then committing it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write(batch, batch_id, root)
        if batch_id not in _committed(spark, root):
            _commit(spark, root, batch_id)
    return handle


def _snapshot_writer(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(root, "table", f"v={batch_id}"))


# --- jobs --------------------------------------------------------------------

def start_order_lines(carts: DataFrame, products: DataFrame, table: str, checkpoint: str,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Price arriving carts against a fixed product snapshot and append the lines to ``table``.

    The same operator as the batch job, on a stream: a stream-static join
    with the deduplicated price lookup.  The file sink's log records which
    files belong to committed micro-batches, so a restart neither loses nor
    repeats a line.
    """
    lines = orders.order_lines(carts, products)
    writer = lines.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, trigger, "order_lines")


def start_category_revenue(carts: DataFrame, products: DataFrame, root: str, checkpoint: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Running per-category figures (the category summary) kept in checkpointed state.

    The state is one row of partial sums per category; each micro-batch
    writes the whole summary as a new version.
    """
    figures = metrics.category_figures(orders.order_lines(carts, products))
    summary = metrics.category_summary_from(figures).select(
        "category", "total_orders", "total_revenue", "avg_order_value", "units_sold")
    writer = (summary.writeStream.outputMode("complete")
                     .foreachBatch(_versioned(root, _snapshot_writer)))
    return _start(writer, checkpoint, trigger, "category_revenue")


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per non-null order date."""
    return (lines.where(F.col("order_date").isNotNull()).groupBy("order_date")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum("quantity").cast("bigint").alias("units"),
                      F.sum("total_amount").cast("decimal(28,6)").alias("revenue")))


def start_daily_revenue(carts: DataFrame, products: DataFrame, root: str, checkpoint: str,
                        trigger: Trigger | None = None) -> StreamingQuery:
    """Running revenue per order date; no watermark, so late carts for old dates still count.

    The state holds one row per calendar day seen, which stays small
    however many carts arrive.
    """
    writer = (daily_revenue(orders.order_lines(carts, products)).writeStream
              .outputMode("complete").foreachBatch(_versioned(root, _snapshot_writer)))
    return _start(writer, checkpoint, trigger, "daily_revenue")


def start_cart_dedupe(carts: DataFrame, table: str, checkpoint: str,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Pass each cart id on once; the ids seen so far live in checkpointed state.

    There is no event time to bound the state, so it grows with the number
    of distinct carts; on a cluster set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
    to keep it off the heap.
    """
    writer = (carts.dropDuplicates(["id"]).writeStream.format("parquet")
                   .option("path", table).outputMode("append"))
    return _start(writer, checkpoint, trigger, "cart_dedupe")


# --- the product dimension in key buckets --------------------------------------

_PLACES = "bucket int, version bigint, buckets int"


def _bucket(key: str, buckets: int):
    return F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(buckets)).alias("bucket")


def _buckets_of(df: DataFrame) -> list[int]:
    """The buckets that occur; there are no more than the table was made with."""
    return [r.bucket for r in df.select("bucket").distinct().collect()]


def _write_buckets(df: DataFrame, key: str, buckets: int, path: str) -> None:
    (df.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
       .write.mode("overwrite").partitionBy("bucket").parquet(path))


def _read_buckets(spark: SparkSession, schema: StructType, root: str, part: str,
                  places: dict[int, int]) -> DataFrame:
    """The rows of ``part`` in the given buckets, each from the version that holds it."""
    paths = [os.path.join(root, part, f"v={version}", f"bucket={bucket}") for bucket, version in sorted(places.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


_FIRST = -1     # the version that holds the dimension as it was before the stream


def _places(spark: SparkSession, root: str, version: int) -> tuple[dict[int, int], int]:
    """Which version holds each bucket, as of ``version``, and how many buckets there are."""
    rows = spark.read.schema(_PLACES).parquet(os.path.join(root, "places", f"v={version}")).collect()
    return {r.bucket: r.version for r in rows if r.bucket is not None}, rows[0].buckets


def read_product_dim(spark: SparkSession, root: str) -> DataFrame | None:
    """The product dimension as of the last committed micro-batch; none before the first."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return _read_buckets(spark, PRODUCT_DIM, root, "table", _places(spark, root, version)[0])


def _upsert_writer(product_dim: DataFrame, run_ts: str, buckets: int):
    """Merge one micro-batch of products into the buckets of the dimension that it touches.

    Each version lists which earlier version holds each bucket, so buckets
    without a product of the batch keep their files.  Besides the dimension,
    a bucket keeps each key's first and last accepted batch rows seen so far (at
    most two rows per product).  It is the batch merge of the original bucket
    with those rows, so the result after the whole stream does not depend on
    arrival order or batch sizes.  A replayed micro-batch starts again from the
    version before it and rewrites its own, so nothing is applied twice.
    """
    def write(batch: DataFrame, batch_id: int, root: str) -> None:
        spark = batch.sparkSession
        base = latest_version(spark, root, before=batch_id)
        original = os.path.join(root, "table", f"v={_FIRST}")
        if base is None:
            _write_buckets(product_dim, "product_id", buckets, original)
        stored = spark.read.schema("product_id bigint, bucket int").parquet(original)
        first = {b: _FIRST for b in _buckets_of(stored)}
        places, count = (first, buckets) if base is None else _places(spark, root, base)

        clean = enrich_products(batch)
        accepted, rejected = split_product_rows(clean)
        accepted = accepted.select(*clean.columns)
        touched = _buckets_of(accepted.select(_bucket("id", count)))
        seen = _read_buckets(spark, accepted.schema, root, "rows",
                             {b: places[b] for b in touched if places.get(b, _FIRST) != _FIRST})
        accepted = seen.unionByName(accepted)
        keyed = accepted.groupBy("id").agg(F.min("src_pos").alias("_lo"), F.max("src_pos").alias("_hi"))
        kept = (accepted.join(keyed, "id")
                        .where((F.col("src_pos") == F.col("_lo")) | (F.col("src_pos") == F.col("_hi")))
                        .drop("_lo", "_hi").dropDuplicates(["src_pos"]))
        _write_buckets(kept, "id", count, os.path.join(root, "rows", f"v={batch_id}"))
        places_now = {b: batch_id for b in touched}
        merged, _ = upsert_products(
            _read_buckets(spark, PRODUCT_DIM, root, "table", {b: _FIRST for b in touched if b in first}),
            _read_buckets(spark, accepted.schema, root, "rows", places_now), run_ts)
        _write_buckets(merged, "product_id", count, os.path.join(root, "table", f"v={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(root, "_quarantine", f"v={batch_id}"))
        listed = [(b, v, count) for b, v in (places | places_now).items()] or [(None, None, count)]
        (spark.createDataFrame(listed, _PLACES).coalesce(1)
              .write.mode("overwrite").parquet(os.path.join(root, "places", f"v={batch_id}")))
    return write


def start_product_upserts(products: DataFrame, product_dim: DataFrame, root: str, checkpoint: str,
                          run_ts: str | None = None, trigger: Trigger | None = None,
                          buckets: int = 16) -> StreamingQuery:
    """Enrich and merge each micro-batch of products into the product dimension.

    ``product_dim`` is the dimension before the stream started; the current
    dimension is ``read_product_dim(spark, root)``.  It is kept in ``buckets``
    parts by key, fixed by the first micro-batch; choose as many as keep one
    part near the size of a file.
    """
    run_ts = parse_run_ts(run_ts)
    writer = products.writeStream.foreachBatch(
        _versioned(root, _upsert_writer(product_dim, run_ts, buckets)))
    return _start(writer, checkpoint, trigger, "product_upserts")


def start_payload_landing(payloads: DataFrame, raw_root: str, checkpoint: str,
                          trigger: Trigger | None = None) -> StreamingQuery:
    """Land bodies as they arrive, in the batch raw-zone layout, each exactly once.

    Counts are then ``landing_counts`` over the raw zone read back.
    """
    writer = (pl.to_raw_zone(payloads).writeStream.format("json")
                .option("path", raw_root).partitionBy("entity", "fetch_date").outputMode("append"))
    return _start(writer, checkpoint, trigger, "payload_landing")
