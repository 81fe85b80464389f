"""Price periods, elasticities and stock cover against plain Python over the stored tables."""

import datetime as dt
from collections import defaultdict

import pytest

from tillroll.operators.warehouse import dedupe_rerun_facts
from tillroll.plans import pricing, snapshot
from tillroll.sources import read_table

RUN = dt.datetime(2025, 1, 2, 6)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def runs(points):
    """(time, price) of each change in a list of (time, price) in order."""
    return [x for k, x in enumerate(points) if not k or points[k - 1][1] != x[1]]


def versions(spark, folder):
    found = defaultdict(list)
    for r in read_table(spark, folder, "product_dim_history").collect():
        if r.price is not None:
            found[r.product_id].append((r.loaded_at, r.version_id, r.price))
    return found


def test_price_periods(spark, folder, scratch):
    stored = versions(spark, folder)
    got = defaultdict(list)
    for r in pricing.product_price_history(spark, folder, lake=scratch).orderBy("product_id", "valid_from").collect():
        got[r.product_id].append((r.valid_from, r.valid_to, r.price))
    for product, periods in got.items():
        assert [p[1] for p in periods] == [p[0] for p in periods[1:]] + [None]
        assert all(a[2] != b[2] for a, b in zip(periods, periods[1:]))
        last = {t: p for t, _, p in sorted(stored[product], key=lambda v: v[:2])}
        assert [(a, p) for a, _, p in periods if a < RUN] == runs(sorted(last.items()))


def test_elasticity(spark, folder):
    fact = read_table(spark, folder, "order_fact")
    latest = max(r.order_date for r in fact.select("order_date").collect() if r.order_date)
    units = defaultdict(int)
    for r in dedupe_rerun_facts(fact).collect():
        units[r.product_id, r.order_date] += r.quantity or 0
    want = {}
    for product, rows in versions(spark, folder).items():
        by_day = {t.date(): p for t, _, p in sorted(rows, key=lambda v: v[:2])}
        changes = runs(sorted((d, p) for d, p in by_day.items() if d <= latest))
        ends = [d for d, _ in changes[1:]] + [latest + dt.timedelta(1)]
        spans = [(d, p, (e - d).days, sum(units.get((product, d + dt.timedelta(k)), 0) for k in range((e - d).days)))
                 for (d, p), e in zip(changes, ends)]
        for (_, p, a, u), (d, q, b, v) in zip(spans, spans[1:]):
            o, n, moved = u / a, v / b, (float(q) - float(p)) / (float(q) + float(p)) if q + p else 0
            want[product, d] = (p, q, a, b, u, v, (n - o) / (n + o) / moved if n + o and moved else None)
    got = {(r.product_id, r.changed_on): tuple(r)[2:] for r in pricing.price_elasticity(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for key, row in want.items():
        assert got[key][:6] == row[:6]
        assert got[key][6] == (row[6] if row[6] is None else pytest.approx(row[6]))


def test_stock_cover(spark, folder):
    sold = defaultdict(int)
    for r in dedupe_rerun_facts(read_table(spark, folder, "order_fact")).collect():
        if r.order_date and dt.date(2024, 11, 1) <= r.order_date < dt.date(2024, 12, 1):
            sold[r.product_id] += r.quantity or 0
    first = {}
    for r in snapshot.enriched_products(spark, folder).orderBy("src_pos").collect():
        first.setdefault(r.id, (r.title_clean, r.stock_units, r.stock_status))
    got = pricing.stock_cover(spark, folder).collect()
    assert len(got) == len(first)
    for r in got:
        n = sold.get(r.product_id, 0)
        assert tuple(r)[1:5] == (*first[r.product_id], n)
        assert r.days_left == (pytest.approx(r.stock_units * 30 / n) if n > 0 else None)
