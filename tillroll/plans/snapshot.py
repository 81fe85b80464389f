"""Jobs over today's snapshots: the catalogue, the carts and the batch figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import parse_run_ts, run_stamps
from tillroll.operators import metrics, orders, products as prod
from tillroll.plans import DEFAULT_RUN_TS
from tillroll.schemas import CARTS, PRODUCTS
from tillroll.session import lake_dir, run_dir
from tillroll.sinks import write_csv, write_document, write_json_records, write_parquet
from tillroll.sources import read_table


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def _carts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carts")


def build_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Today's carts priced against today's catalogue, one row per matched item."""
    return orders.order_lines(_carts(spark, folder), _products(spark, folder))


def enriched_products(spark: SparkSession, folder: str) -> DataFrame:
    return prod.enrich_products(_products(spark, folder))


def enrich_products(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Clean and label the catalogue, publishing it as JSON records and as CSV.

    Returns the JSON records read back.
    """
    out = run_dir(spark, lake, "processed/products_clean")
    clean = write_json_records(enriched_products(spark, folder), os.path.join(out, "json"))
    write_csv(clean, os.path.join(out, "csv"))
    return clean


def curate_clean_products(spark: SparkSession, folder: str, lake: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Publish the curated dataset from clean products as Parquet, replacing the last one."""
    out = out or os.path.join(lake_dir(spark, lake), "processed", "products")
    return write_parquet(prod.curate_clean_products(enriched_products(spark, folder)), out)


def curate_raw_products(spark: SparkSession, folder: str, lake: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Standalone job: raw products read with the declared schema, curated to Parquet."""
    raw = read_table(spark, folder, "products", schema=PRODUCTS)
    out = out or os.path.join(lake_dir(spark, lake), "processed", "products_raw_curated")
    return write_parquet(prod.curate_raw_products(raw), out)


def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return prod.low_stock_products(enriched_products(spark, folder))


def category_price_bucket_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return prod.category_price_bucket_matrix(enriched_products(spark, folder))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prod.discount_summary(enriched_products(spark, folder))


def low_stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return prod.low_stock_by_category(enriched_products(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_summary(build_order_lines(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_by_category(build_order_lines(spark, folder))


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_category(build_order_lines(spark, folder))


def compute_kpis(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """The five headline figures, published as indented JSON at processed/kpis/kpis.json."""
    path = os.path.join(lake_dir(spark, lake), "processed", "kpis", "kpis.json")
    return write_document(metrics.kpis(build_order_lines(spark, folder)), path)


def daily_report(spark: SparkSession, folder: str, lake: str | None = None,
                 run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The dated report, written under reports/YYYY/MM/DD/daily_report.json.

    A rerun on the same day replaces that day's document.
    """
    run_ts = parse_run_ts(run_ts)
    key = run_stamps(run_ts)["report_key"]
    path = os.path.join(lake_dir(spark, lake), "reports", key, "daily_report.json")
    report = metrics.daily_report(build_order_lines(spark, folder),
                                  enriched_products(spark, folder), run_ts)
    return write_document(report, path)


def unmatched_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    return orders.unmatched_cart_items(_carts(spark, folder), _products(spark, folder))


def unknown_cart_users(spark: SparkSession, folder: str) -> DataFrame:
    return orders.unknown_cart_users(_carts(spark, folder), read_table(spark, folder, "users"))


def cart_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    return orders.cart_date_audit(_carts(spark, folder))


def cart_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return orders.cart_size_distribution(read_table(spark, folder, "carts", schema=CARTS))


def export_order_lines_csv(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Today's order lines as CSV with a header, read back with the declared schema.

    Nulls are written as \\N, so an empty string and a null stay apart, and
    spaces are kept; the read-back equals the lines exactly.
    """
    out = run_dir(spark, lake, "processed/order_lines_csv")
    return write_csv(build_order_lines(spark, folder), out)


def export_clean_products_json(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Clean products as JSON Lines with nulls written out, read back with the declared schema."""
    out = run_dir(spark, lake, "processed/products_clean_json")
    return write_json_records(enriched_products(spark, folder), out)
