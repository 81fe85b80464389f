import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.operators import facts, orders
from tillroll.operators.layout import clustered
from tillroll.operators.quality import GateFailed
from tillroll.operators.warehouse import append_facts
from tillroll.plans import warehouse
from tests.helpers import  rows_of

COMPARED = [
    "upsert_product_dim", "insert_new_users", "conform_order_lines", "assign_order_ids",
    "append_order_facts", "reload_order_facts_idempotent", "category_sales_snapshot",
    "dedupe_rerun_facts", "layout_order_facts", "cluster_order_facts",
]


def _folder_with(base: str, target: str, replaced: dict[str, str]) -> str:
    """A table folder linking to ``base`` except for the tables in ``replaced``."""
    os.makedirs(target, exist_ok=True)
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        os.symlink(replaced.get(name, path), os.path.join(target, os.path.basename(path)))
    return target


def test_idempotent_reload_adds_nothing_the_second_time(spark, odd, scratch):
    first = warehouse.reload_order_facts_idempotent(spark, odd, lake=scratch)
    stored = os.path.join(scratch, "first_facts")
    first.write.parquet(stored)
    again = warehouse.reload_order_facts_idempotent(
        spark, _folder_with(odd, os.path.join(scratch, "tables"), {"order_fact": stored}),
        lake=os.path.join(scratch, "second"))
    assert rows_of(again) == rows_of(first)


def test_idempotent_reload_replaces_the_days_category_snapshot(spark, small, scratch):
    for _ in range(2):
        warehouse.reload_order_facts_idempotent(spark, small, lake=scratch)
    history = spark.read.parquet(os.path.join(scratch, "warehouse", "agg_category_sales"))
    per_category = history.groupBy("report_date", "category").count()
    assert per_category.where(F.col("count") > 1).count() == 0


def test_dedupe_is_idempotent_and_leaves_one_load_per_cart(spark, odd, scratch):
    once = warehouse.dedupe_rerun_facts(spark, odd, lake=scratch)
    loads = once.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.countDistinct(F.to_date("created_at")).alias("n"))
    assert loads.where(F.col("n") > 1).count() == 0
    stored = os.path.join(scratch, "deduped")
    once.write.parquet(stored)
    twice = warehouse.dedupe_rerun_facts(
        spark, _folder_with(odd, os.path.join(scratch, "tables"), {"order_fact": stored}),
        lake=os.path.join(scratch, "again"))
    assert rows_of(twice) == rows_of(once)


def test_layout_sorts_each_file_by_user_then_product(spark, odd, scratch):
    out = os.path.join(scratch, "layout")
    warehouse.layout_order_facts(spark, odd, out=out)
    months = [d for d in os.listdir(out) if d.startswith("order_month=")]
    assert "order_month=__null__" in months
    for path in glob.glob(os.path.join(out, "order_month=*", "*.parquet")):
        t = pq.read_table(path, columns=["user_id", "product_id"]).to_pylist()
        keys = [((r["user_id"] is not None, r["user_id"] or 0),
                 (r["product_id"] is not None, r["product_id"] or 0)) for r in t]
        assert keys == sorted(keys), path


def _share_of_files_read(files, key, values):
    """The mean share of files whose stored range of ``key`` can hold a value."""
    ranges = []
    for path in files:
        meta = pq.read_metadata(path)
        column = meta.schema.names.index(key)
        stats = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
        ranges.append([(s.min, s.max) for s in stats if s.has_min_max])
    return sum(any(a <= v <= b for a, b in r) for v in values for r in ranges) / len(values) / len(files)


def test_clustered_facts_skip_files_for_each_of_three_keys(spark, small, scratch):
    laid = warehouse.cluster_order_facts(spark, small, lake=scratch, files=64)
    files = [f.removeprefix("file://") for f in laid.inputFiles()]
    assert len(files) == 64
    by_month = os.path.join(scratch, "by_month")
    warehouse.layout_order_facts(spark, small, out=by_month)
    months = glob.glob(os.path.join(by_month, "*", "*.parquet"))
    values = {k: [r[0] for r in laid.where(F.col(k).isNotNull()).select(k).distinct().collect()]
              for k in ("order_date", "user_id", "product_id")}
    shares = {k: _share_of_files_read(files, k, v) for k, v in values.items()}
    assert max(shares.values()) < 0.5, shares
    assert shares["product_id"] < _share_of_files_read(months, "product_id", values["product_id"]) / 2


def test_clustering_spreads_one_hot_key_and_takes_empty_tables(spark):
    rows = spark.range(4000).selectExpr("if(id % 3 = 0, id, 7) AS user_id", "cast(null AS date) AS day", "id % 2 AS _cell_of")
    laid = clustered(rows, ["user_id", "day"], 8)
    assert rows_of(laid) == rows_of(rows)
    sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 4000 / 2
    assert clustered(rows.limit(0), ["user_id", "day"], 8).count() == 0


def test_upsert_quarantines_refused_rows_with_a_reason(spark, odd, scratch):
    out = os.path.join(scratch, "dim")
    warehouse.upsert_product_dim(spark, odd, out=out)
    refused = spark.read.parquet(os.path.join(out, "_quarantine"))
    assert refused.count() > 0
    assert refused.where(F.col("reject_reason").isNull()).count() == 0


def test_init_creates_missing_tables_and_keeps_existing_ones(spark, small, scratch):
    loc = os.path.join(scratch, "star")
    first = {r.table_name: (r.created, r.n_rows) for r in
             warehouse.init_star_schema(spark, small, location=loc).collect()}
    assert first == {name: (True, 0) for name in first} and len(first) == 4
    spark.range(3).selectExpr("id AS order_id").write.mode("overwrite").parquet(
        os.path.join(scratch, "probe"))
    second = {r.table_name: (r.created, r.n_rows) for r in
              warehouse.init_star_schema(spark, small, location=loc).collect()}
    assert second == {name: (False, 0) for name in second}
    # Tables that the folder stores exist already; only the sales history is missing there.
    given = {r.table_name: (r.created, r.n_rows) for r in
             warehouse.init_star_schema(spark, small, lake=os.path.join(scratch, "lake")).collect()}
    for name, found in given.items():
        path = os.path.join(small, f"{name}.parquet")
        assert found == ((False, spark.read.parquet(path).count()) if os.path.exists(path) else (True, 0))
    assert given["order_fact"][1] > 0


def test_lookup_reads_only_the_months_of_its_range(spark, small, scratch):
    laid = warehouse.layout_order_facts(spark, small, out=os.path.join(scratch, "by_month"))
    products = spark.read.parquet(os.path.join(small, "product_dim.parquet"))
    found = facts.lookup_user_orders(laid, products, 1, "2024-05-20", "2024-06-30")
    plain = facts.lookup_user_orders(laid.drop("order_month"), products, 1, "2024-05-20", "2024-06-30")
    assert rows_of(found.drop("order_month")) == rows_of(plain) != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "order_month" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_load_star_schema_writes_all_three_tables(spark, small, scratch):
    out = os.path.join(scratch, "star")
    summary = {r.table_name: r for r in warehouse.load_star_schema(spark, small, out=out).collect()}
    assert set(summary) == {"product_dim", "user_dim", "order_fact"}
    assert all(r.n_after >= r.n_before for r in summary.values())


def test_load_star_schema_refuses_before_any_write(spark, small, scratch):
    # A stored dimension whose user ids repeat breaks the primary key.
    stored = os.path.join(scratch, "bad_users")
    users = spark.read.parquet(os.path.join(small, "user_dim.parquet"))
    users.unionByName(users.limit(1)).write.parquet(stored)
    folder = _folder_with(small, os.path.join(scratch, "tables"), {"user_dim": stored})
    out = os.path.join(scratch, "star")
    with pytest.raises(GateFailed):
        warehouse.load_star_schema(spark, folder, out=out)
    assert not os.path.exists(os.path.join(out, "order_fact"))


def _files(path):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_a_second_load_adds_a_part_and_leaves_stored_files_alone(spark, small, scratch):
    first, second = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    one = {r.table_name: r for r in warehouse.load_star_schema(spark, small, out=first).collect()}
    before = _files(first)
    two = {r.table_name: r for r in warehouse.load_star_schema(
        spark, small, run_ts="2025-01-03 06:00:00", out=second, warehouse_dir=first).collect()}
    assert _files(first) == before
    added = one["order_fact"].n_after - one["order_fact"].n_before
    assert added > 0 and two["order_fact"].n_before == one["order_fact"].n_after
    assert two["order_fact"].n_after == two["order_fact"].n_before + added
    assert spark.read.parquet(os.path.join(second, "order_fact")).count() == added
    facts = warehouse.stored_facts(spark, small, second)
    assert facts.select("order_id").distinct().count() == facts.count() == two["order_fact"].n_after


def test_all_jobs_share_one_category_history(spark, small, scratch):
    once = warehouse.category_sales_snapshot(spark, small, lake=scratch)
    again = warehouse.category_sales_snapshot(spark, small, lake=scratch)
    assert rows_of(again) == rows_of(once)
    history = spark.read.parquet(warehouse.category_history(spark, scratch))
    assert history.count() == 2 * once.count()
    warehouse.reload_order_facts_idempotent(spark, small, lake=scratch)
    assert spark.read.parquet(warehouse.category_history(spark, scratch)).groupBy("category").count().where(
        "count > 1").count() == 0


def test_a_repeated_load_reads_only_parts_with_todays_carts(spark, small, scratch):
    first, again, later = (os.path.join(scratch, name) for name in ("first", "again", "later"))
    lines = orders.order_lines(spark.read.parquet(os.path.join(small, "carts.parquet")), spark.read.parquet(os.path.join(small, "products.parquet")))
    # Cart ids beyond all stored ones, made up for the test.
    today = lines.withColumn("cart_id", F.col("cart_id") + 10_000_000)
    warehouse.load_star_schema(spark, small, out=first, lines=today)
    warehouse.load_star_schema(spark, small, out=again, lines=today, warehouse_dir=first, idempotent=True)
    old, new, none = warehouse.fact_parts(spark, small, again)
    assert new.first_cart > old.last_cart and new.last_order > old.last_order and none.last_order is None
    assert warehouse.parts_holding([old, new, none], new.first_cart, new.last_cart) == [new]
    assert warehouse.parts_holding([old, new, none], None, None) == []
    more = today.unionByName(lines.withColumn("cart_id", F.col("cart_id") + 20_000_000))
    warehouse.load_star_schema(spark, small, out=later, lines=more, warehouse_dir=again, idempotent=True)
    added = spark.read.parquet(os.path.join(later, "order_fact")).agg(F.count("*"), F.min("cart_id"), F.min("order_id")).first()
    stored = spark.read.parquet(new.path).count()
    assert stored and tuple(added) == (stored, new.first_cart + 10_000_000, new.last_order + 1)


def test_a_reload_numbers_no_lines_of_stored_carts(spark, small):
    """Only lines that are appended or refused are moved into order and stored with a number."""
    lines = orders.order_lines(spark.read.parquet(os.path.join(small, "carts.parquet")), spark.read.parquet(os.path.join(small, "products.parquet")))
    users, products = lines.select("user_id").distinct(), lines.select("product_id").distinct().where("product_id % 5 != 0")
    new, refused = append_facts(lines.select("cart_id"), lines, users, products, "2025-01-02 06:00:00", idempotent=True, start=0)
    n_refused = refused.count()
    assert new.count() == 0 and 0 < n_refused < lines.count()
    assert sum(pq.ParquetFile(name.removeprefix("file://")).metadata.num_rows for name in refused.inputFiles()
               if "/numbered-" in name) == n_refused


def test_new_facts_are_not_staged_before_they_are_written(spark, small, scratch):
    warehouse.load_star_schema(spark, small, out=scratch)
    assert os.listdir(os.path.join(scratch, "order_fact")) and not os.path.exists(os.path.join(scratch, "_staging", "order_fact"))
