"""The fact table rebuilt from landed bodies, against a plain Python reading."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import payload_oracle as oracle
from tests.helpers import _norm, rows_of
from tillroll.operators.asof import values_on_days
from tillroll.plans import warehouse


def day_of(text):
    try:
        return dt.datetime.strptime((text or "")[:10], "%Y-%m-%d").date() if len((text or "")[:10]) == 10 else None
    except ValueError:
        return None


def rebuilt(payloads, versions, known_users):
    """Accepted and refused lines, one cart and one item at a time."""
    fetched, seen, facts, refused = {r.payload_id: r.fetched_at for r in payloads}, set(), [], 0
    carts = oracle.carts([(r.payload_id, r.entity, r.status, r.body) for r in payloads])
    prices = {}
    for v in sorted(versions, key=lambda v: (v.loaded_at, v.version_id)):
        if v.price is not None:
            prices.setdefault(v.product_id, []).append((v.loaded_at.date(), v.price))
    for payload, _, cart, user, date, items in sorted(carts, key=lambda c: (fetched[c[0]], c[0], c[1])):
        if cart is None or cart in seen:
            continue
        seen.add(cart)
        for product, quantity in items or []:
            held = [p for day, p in prices.get(product, []) if day <= fetched[payload].date()]
            if user not in known_users or not held or quantity is None or day_of(date) is None or abs(held[-1] * quantity) >= 10 ** 8:
                refused += 1
                continue
            facts.append((len(facts) + 1, cart, user, product, quantity, held[-1], held[-1] * quantity, day_of(date), fetched[payload]))
    return facts, refused


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rebuilt_facts_equal_a_plain_reading(spark, scratch, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    payloads, versions, users = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")).collect()
                                 for t in ("api_payloads", "product_dim_history", "user_dim"))
    facts, refused = rebuilt(payloads, versions, {u.user_id for u in users if u.user_id is not None})
    got = warehouse.rebuild_order_facts(spark, folder, lake=scratch)
    assert rows_of(got) == sorted((tuple(map(_norm, f)) for f in facts), key=repr) and facts
    place = os.path.dirname(got.inputFiles()[0]).removeprefix("file://")
    assert spark.read.parquet(os.path.join(os.path.dirname(place), "_quarantine")).count() == refused


def test_the_last_version_by_the_end_of_a_day_counts(spark):
    # Versions made up for the test: one day with several, one null, one product without any.
    versions = spark.createDataFrame(
        [(1, 3, 1, Decimal(5)), (1, 3, 2, Decimal(6)), (1, 7, 1, None), (2, 1, 1, Decimal(9))], "k int, d int, o int, v decimal(5,0)")
    asked = spark.createDataFrame([(1, d) for d in (2, 3, 6, 7, 8)] * 2 + [(2, 1), (3, 9)], "k int, d int")
    got = values_on_days(asked, versions, "k", "d", "v", ["o"])
    assert {(r.k, r.d): r.v for r in got.collect()} == {
        (1, 2): None, (1, 3): 6, (1, 6): 6, (1, 7): None, (1, 8): None, (2, 1): 9, (3, 9): None}
    assert got.count() == 7
