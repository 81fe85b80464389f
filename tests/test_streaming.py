"""Streams fed with a table in shuffled files over two rounds, stopped and restarted between.

After both rounds the stream's result must equal the batch job over the
whole table.
"""

import collections
import os

import pytest
from pyspark.sql import functions as F

from tillroll import streaming
from tillroll.plans import payloads, reference_sql, snapshot, warehouse
from tillroll.sources import read_table
from tests.helpers import assert_same_rows, duck, rows_of


def _arrive(df, source, rounds=2, files=3, seed=7):
    """Write ``df`` into ``source`` as shuffled files, one round at a time (a generator)."""
    tagged = df.withColumn("_round", (F.rand(seed) * rounds).cast("int"))
    for r in range(rounds):
        (tagged.where(F.col("_round") == r).drop("_round")
               .repartition(files).write.mode("append").parquet(source))
        yield r


def _run_rounds(spark, table, folder, scratch, start):
    df = read_table(spark, folder, table)
    source = os.path.join(scratch, "source")
    checkpoint = os.path.join(scratch, "checkpoint")
    for _ in _arrive(df, source):
        stream = streaming.file_stream(spark, source, df.schema, max_files_per_trigger=2)
        query = start(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_streamed_order_lines_equal_the_batch_lines(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    products = read_table(spark, folder, "products")
    table = os.path.join(scratch, "lines")
    _run_rounds(spark, "carts", folder, scratch,
                lambda s, c: streaming.start_order_lines(s, products, table, c))
    assert_same_rows(spark.read.parquet(table), duck(folder), reference_sql("build_order_lines"))


def test_running_daily_revenue_counts_late_carts(spark, odd, scratch):
    products = read_table(spark, odd, "products")
    root = os.path.join(scratch, "daily")
    _run_rounds(spark, "carts", odd, scratch,
                lambda s, c: streaming.start_daily_revenue(s, products, root, c))
    got = streaming.read_latest_version(spark, root)
    assert got.where(F.year("order_date") < 2024).count() > 0
    assert_same_rows(got, duck(odd), reference_sql("daily_revenue"))


def test_deduped_carts_emit_each_id_once(spark, odd, scratch):
    table = os.path.join(scratch, "carts_once")
    _run_rounds(spark, "carts", odd, scratch, lambda s, c: streaming.start_cart_dedupe(s, table, c))
    got = spark.read.parquet(table)
    carts = read_table(spark, odd, "carts")
    assert got.count() == carts.select("id").distinct().count()
    assert got.groupBy("id").count().where(F.col("count") > 1).count() == 0
    # Every emitted row is one of the table's rows.
    assert set(rows_of(got)) <= set(rows_of(carts))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_streamed_upserts_equal_one_batch_merge(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    dim = read_table(spark, folder, "product_dim")
    root = os.path.join(scratch, "dim")
    _run_rounds(spark, "products", folder, scratch,
                lambda s, c: streaming.start_product_upserts(s, dim, root, c, "2025-01-02 06:00:00"))
    got = streaming.read_product_dim(spark, root)
    assert rows_of(got) == rows_of(warehouse.upsert_product_dim(spark, folder))


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, small, scratch):
    dim, products = read_table(spark, small, "product_dim"), read_table(spark, small, "products")
    source, root, checkpoint = (os.path.join(scratch, n) for n in ("source", "dim", "checkpoint"))
    files = []
    one = products.where(F.col("price").isNotNull()).orderBy("src_pos").limit(1)
    for part in (products, one.withColumn("src_pos", F.lit(10 ** 6).cast(products.schema["src_pos"].dataType))):
        part.write.mode("append").parquet(source)
        stream = streaming.file_stream(spark, source, products.schema)
        streaming.start_product_upserts(stream, dim, root, checkpoint, "2025-01-02 06:00:00", buckets=8).awaitTermination()
        files.append({f.split("/table/")[1].rsplit("/", 1)[0] for f in streaming.read_product_dim(spark, root).inputFiles()})
    assert len(files[0]) == len(files[1]) == 8
    assert len(files[1] - files[0]) == 1


def test_streamed_landing_equals_the_batch_landing(spark, odd, scratch):
    raw = os.path.join(scratch, "raw")
    _run_rounds(spark, "api_payloads", odd, scratch,
                lambda s, c: streaming.start_payload_landing(s, raw, c))
    landed = payloads.read_raw_zone(spark, raw)
    src = read_table(spark, odd, "api_payloads")
    pairs = collections.Counter(tuple(r) for r in landed.select("entity", "body").collect())
    assert pairs == collections.Counter(tuple(r) for r in src.select("entity", "body").collect())
    batch = payloads.land_raw_payloads(spark, odd, lake=os.path.join(scratch, "batch"))
    from tillroll.sources.payloads import landing_counts
    assert rows_of(landing_counts(landed)) == rows_of(batch)
