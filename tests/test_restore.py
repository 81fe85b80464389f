"""Restoring the star schema to an earlier time, and exporting what a load changes."""

import datetime as dt
import json
import os

import pytest

from tillroll.operators.restore import restore_star_schema
from tillroll.plans import reference_sql, warehouse
from tillroll.sources import read_table
from tests.helpers import assert_same_rows, duck, rows_of

THEN = "2024-10-01 00:00:00"
TABLES = ["product_dim", "product_dim_history", "user_dim", "order_fact"]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_products_match_reference_sql(spark, folder, scratch):
    assert_same_rows(warehouse.restore_warehouse(spark, folder, lake=scratch), duck(folder), reference_sql("restore_warehouse"))


def test_restoring_again_changes_nothing(spark, folder, scratch):
    warehouse.restore_warehouse(spark, folder, lake=scratch)
    base = os.path.join(scratch, "warehouse", "restored")
    once = [read_table(spark, os.path.join(base, os.listdir(base)[0]), name) for name in TABLES]
    again = restore_star_schema(*once, THEN)
    for name, frame in zip(TABLES, once):
        assert rows_of(again[name]) == rows_of(frame)
    facts, limit = once[3].collect(), dt.datetime.fromisoformat(THEN)
    assert facts and all(r.created_at <= limit for r in facts)
    assert {r.user_id for r in facts if r.user_id} <= {r.user_id for r in once[2].collect()}
    before = read_table(spark, folder, "order_fact").where(f"created_at <= '{THEN}'")
    assert rows_of(once[3]) == rows_of(before)


def plain(value):
    """A value as it reads back from JSON, numbers and times of one form."""
    if isinstance(value, dt.datetime):
        return value.isoformat(timespec="microseconds")
    return value.isoformat() if isinstance(value, dt.date) else value if value is None or isinstance(value, str) else float(value)


def test_stored_tables_with_changes_equal_the_load(spark, folder, scratch):
    changes = warehouse.export_warehouse_changes(spark, folder, lake=scratch).collect()
    loads = {"product_dim": warehouse.upsert_product_dim, "user_dim": warehouse.insert_new_users,
             "order_fact": warehouse.append_order_facts}
    for name, load in loads.items():
        stored = {r[0]: {k: plain(v) for k, v in r.asDict().items()} for r in read_table(spark, folder, name).collect()}
        loaded = {r[0]: {k: plain(v) for k, v in r.asDict().items()} for r in load(spark, folder, lake=scratch).collect()}
        for r in (r for r in changes if r.table_name == name):
            record = {k: v if v is None or isinstance(v, str) else float(v) for k, v in json.loads(r.record).items()}
            assert r.change == ("update" if r.row_key in stored else "insert")
            assert stored.get(r.row_key) != record
            stored[r.row_key] = record
        assert stored == loaded
