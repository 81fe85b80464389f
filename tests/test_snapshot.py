"""Snapshot and quality jobs over a small hand-built day: five products, five carts, three users."""

import hashlib
import math
import os

import pytest

from tillroll.functions.money import mean_half_up
from tillroll.plans import quality, snapshot
from tillroll.schemas import CARTS, ORDER_FACT, PRODUCTS
from tests.helpers import rows_of

PRODUCT_ROWS = [
    # id, title, price, category, (rate, count); the repeat of product 1 has a new price
    (1, "Mug", 19.99, "home", (4.5, 10)), (2, "Lamp", 50.0, "home", (3.996, 5)), (1, "Mug", 21.0, "home", (4.5, 10)),
    (3, None, math.nan, None, None), (4, "Pen", 100.0, "office", (2.0, None)),
]
CART_ROWS = [
    # id, user, date, [(product, quantity)]
    (10, 1, "2025-01-01T10:00:00.000Z", [(1, 2), (2, 1)]), (11, 9, "2025-01-01", [(4, 3), (77, 1)]),
    (12, None, "", []), (13, 2, None, None), (14, 2, "soon", [(None, 1), (2, 4)]),
]


def stock(product):
    return int(hashlib.md5(f"42:{product}".encode()).hexdigest()[:8], 16) % 200 + 1


def status(product):
    return "Low Stock" if stock(product) < 20 else "In Stock"


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("day"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    named = {"products": [dict(id=i, title=t, price=p, description="d", category=c, image="i", rating=r, src_pos=n)
                          for n, (i, t, p, c, r) in enumerate(PRODUCT_ROWS)],
             "carts": [dict(zip(("id", "userId", "date", "products"), r)) | {"__v": 0, "src_pos": n}
                       for n, r in enumerate(CART_ROWS)]}
    for name, schema in (("products", PRODUCTS), ("carts", CARTS)):
        write(name, [tuple(r[f] for f in schema.names) for r in named[name]], schema)
    write("users", [(1, "a", 0), (2, None, 1), (2, None, 2)], "id bigint, email string, src_pos bigint")
    write("order_fact", [], ORDER_FACT)
    return folder


def picked(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_products_are_labelled(spark, day, scratch):
    got = picked(snapshot.enrich_products(spark, day, lake=scratch), "src_pos", "price", "rating_score", "rating_count",
                 "price_bucket", "stock_units", "stock_status")
    buckets = ["Budget", "Premium", "Mid", "Luxury", "Luxury"]
    assert got == [(n, None if p != p else p, r and r[0], r and r[1], b, stock(i), status(i))
                   for n, ((i, _, p, _, r), b) in enumerate(zip(PRODUCT_ROWS, buckets))]


@pytest.mark.parametrize("job, place", [(snapshot.curate_clean_products, "products"),
                                        (snapshot.curate_raw_products, "products_raw_curated")])
def test_curated_products_replace_the_last_ones(spark, day, scratch, job, place):
    for _ in range(2):
        got = picked(job(spark, day, lake=scratch), "src_pos", "rating_score", "high_rated")
    # 3.996 rounds to 4.0 but is not high rated.
    assert got == [(0, 4.5, "Yes"), (1, 4.0, "No"), (2, 4.5, "Yes"), (3, None, "No"), (4, 2.0, "No")]
    assert spark.read.parquet(os.path.join(scratch, "processed", place)).count() == 5


def test_figures_per_category_count_each_product_once(spark, day):
    assert picked(snapshot.category_price_bucket_matrix(spark, day), "category", "price_bucket", "n_products", "avg_price") == sorted(
        [("home", "Budget", 1, 19.99), ("home", "Premium", 1, 50.0), ("office", "Luxury", 1, 100.0), (None, "Luxury", 1, None)], key=repr)
    discounts = picked(snapshot.discount_summary(spark, day), "category", "n_products", "avg_rating")
    assert sorted(discounts, key=repr) == sorted([("home", 1, 4.5), ("home", 1, 3.996), ("office", 1, 2.0), (None, 1, None)], key=repr)
    groups = {"home": [1, 2], "office": [4], None: [3]}
    assert picked(snapshot.low_stock_by_category(spark, day), "category", "n_low", "n_in_stock", "total_units") == sorted(
        [(c, sum(stock(i) < 20 for i in ids), sum(stock(i) >= 20 for i in ids), sum(map(stock, ids)))
         for c, ids in groups.items()], key=repr)
    assert picked(snapshot.low_stock_products(spark, day), "src_pos", "stock_units") == [
        (n, stock(r[0])) for n, r in enumerate(PRODUCT_ROWS) if stock(r[0]) < 20]


def test_cart_audits(spark, day):
    assert picked(snapshot.unmatched_cart_items(spark, day), "cart_id", "product_id", "quantity") == [(11, 77, 1), (14, None, 1)]
    assert picked(snapshot.unknown_cart_users(spark, day), "cart_id", "user_id", "reason", "n_items") == [
        (11, 9, "unknown_user", 2), (12, None, "null_user", 0)]
    assert picked(snapshot.cart_date_audit(spark, day), "cart_id", "reason") == [(12, "empty"), (13, "null"), (14, "unreadable")]
    assert picked(snapshot.cart_size_distribution(spark, day), "n_items", "n_carts", "units") == [(0, 2, 0), (2, 3, 12)]


def test_kpis_and_report(spark, day, scratch):
    # Lines: 2 x 19.99 and 1 x 50 (cart 10), 3 x 100 (11), 4 x 50 (14).
    kpis = snapshot.compute_kpis(spark, day, lake=scratch).first()
    assert (kpis.total_orders, float(kpis.total_revenue), float(kpis.avg_order_value), kpis.top_category, kpis.total_units_sold) == (
        4, 589.98, 147.5, "office", 10)
    report = snapshot.daily_report(spark, day, lake=scratch).first()
    assert (report.report_date, report.total_orders, float(report.total_revenue)) == ("2025-01-02", 4, 589.98)
    assert [(r.category, r.total_orders, float(r.total_revenue), r.units_sold) for r in report.category_summary] == [
        ("home", 3, 289.98, 7), ("office", 1, 300.0, 3)]
    assert [r.stock_units for r in report.low_stock_products] == [stock(r[0]) for r in PRODUCT_ROWS if stock(r[0]) < 20]


def test_profiles_and_counts(spark, day):
    nulls = {(t, c): n for t, c, n in picked(quality.null_profile(spark, day), "table_name", "column_name", "n_null") if n}
    assert nulls == {("products", "title"): 1, ("products", "price"): 1, ("products", "category"): 1, ("products", "rating"): 1,
                     ("carts", "userId"): 1, ("carts", "date"): 1, ("carts", "products"): 1, ("users", "email"): 2}
    assert rows_of(quality.duplicate_snapshot_records(spark, day)) == [("products", 1, 2, 2, 0, 2), ("users", 2, 2, 1, 1, 2)]
    assert dict(rows_of(quality.row_counts(spark, day))) == {
        "products": 5, "carts": 5, "users": 3, "cart_items": 6, "clean_products": 5, "order_lines": 4, "unmatched_items": 2,
        "stored_facts": 0}


def test_means_are_rounded_once(spark):
    row = spark.sql("SELECT CAST(100 AS DECIMAL(18,6)) AS total, 20001L AS n, CAST(0.01 AS DECIMAL(18,6)) AS cent, 2L AS two")
    got = row.select(mean_half_up(row.total, row.n, "decimal(10,2)").alias("a"), mean_half_up(row.cent, row.two, "decimal(10,2)").alias("b")).first()
    assert (float(got.a), float(got.b)) == (0.0, 0.01)
