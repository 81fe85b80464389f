import datetime as dt
import os
import random

import pytest
from pyspark.sql import Observation, functions as F

from tests.conftest import table_folder
from tillroll.operators.customers import match_accounts, next_purchase
from tillroll.plans import customers


def _groups(accounts):
    """Merge groups that share an address until none do."""
    groups = []
    for account, emails in accounts.items():
        ids, known = {account}, set(emails)
        for other in [g for g in groups if g[1] & known]:
            groups.remove(other)
            ids, known = ids | other[0], known | other[1]
        groups.append((ids, known))
    return sorted((i, min(ids), len(ids)) for ids, _ in groups for i in ids)


def test_accounts_are_matched_through_chains(spark):
    # Addresses made up for the test: one long chain, one shared by many, blanks and nulls.
    rng = random.Random(1)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    rows = [(a, f"link{i}@x.org") for i, a in enumerate(chain)] + [(a, f" LINK{i + 1}@x.org\u00a0") for i, a in enumerate(chain)]
    rows += [(i, "Info@Shop.org") for i in range(60)] + [(200, None), (201, " "), (202, ""), (203, "\u00e9@x.org"), (204, "e@x.org")]
    rows += rows[:5]
    accounts = {}
    for account, email in rows:
        clean = (email or "").strip().lower()
        accounts.setdefault(account, set()).update({clean} - {""})
    users = spark.createDataFrame(rows[::2], "id long, email string")
    dim = spark.createDataFrame(rows[1::2], "user_id long, email string")
    assert sorted(map(tuple, match_accounts(users, dim).collect())) == _groups(accounts)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_each_account_has_one_customer(spark, request, which):
    folder = request.getfixturevalue(which)
    accounts = {}
    for table, key in (("users", "id"), ("user_dim", "user_id")):
        for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(key, "email").collect():
            accounts.setdefault(r[0], set()).update({(r.email or "").strip().lower()} - {""})
    assert sorted(map(tuple, customers.match_customer_accounts(spark, folder).collect())) == _groups(accounts)


def test_chances_beat_the_share_of_buyers(spark):
    fact = spark.read.parquet(os.path.join(table_folder("sf0.01"), "order_fact.parquet"))
    start, end = dt.date(2024, 11, 1), dt.date(2024, 11, 30)
    got = {r.user_id: r.p_purchase for r in next_purchase(fact, str(start), 30).collect()}
    days = fact.where("user_id IS NOT NULL AND order_date IS NOT NULL").select("user_id", "order_date").distinct().collect()
    assert got.keys() == {r.user_id for r in days if r.order_date < start}
    buyers = {r.user_id for r in days if start <= r.order_date <= end}
    share = len(buyers & got.keys()) / len(got)
    assert all(0 <= p <= 1 for p in got.values())
    assert sum((p - (u in buyers)) ** 2 for u, p in got.items()) < len(got) * share * (1 - share)
    # Later orders and repeated loads change nothing.
    known = fact.where(F.col("order_date") < F.lit(start))
    again = {r.user_id: r.p_purchase for r in next_purchase(known.union(known), str(start), 30).collect()}
    assert again == pytest.approx(got, abs=1e-6)


def test_without_a_past_everyone_gets_no_chance(spark):
    fact = spark.createDataFrame([(1, dt.date(2024, 10, 31)), (2, dt.date(2024, 11, 5)), (None, None)],
                                 "user_id long, order_date date")
    assert [tuple(r) for r in next_purchase(fact, "2024-11-01", 30).collect()] == [(1, 0.0)]
    assert next_purchase(fact.limit(0), "2024-11-01", 30).count() == 0


def test_chances_are_scored_in_a_session_that_observed_a_query(spark, small):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert customers.predict_next_purchase(spark, small).count() > 0
