"""Basket mining, sketches, samples, segments, recommendations and forecasts.

Exact results are checked against brute-force computations over the same
Parquet files; estimates are checked against exact figures within their
stated error bounds.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets as basket_ops, recommendations, sampling
from tillroll.plans import analytics, reference_sql
from tillroll.sources import read_table
from tests.helpers import assert_same_rows, duck


def _baskets(folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT cart_id, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) "
        "FROM order_fact WHERE cart_id IS NOT NULL GROUP BY cart_id").fetchall()
    return [frozenset(items or []) for _, items in rows]


def _all_set_counts(baskets):
    counts = Counter()
    for basket in baskets:
        items = sorted(basket)
        for size in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, size))
    return counts


@pytest.fixture(scope="module")
def set_counts(small, odd):
    return {folder: (_all_set_counts(b), len(b))
            for folder in (small, odd) for b in [_baskets(folder)]}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_basket_size_trend_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    df = analytics.basket_size_trend(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql("basket_size_trend"))


def test_basket_size_median_from_the_histogram(spark):
    # Made-up facts: four carts in one month (sizes 1, 2, 2, 5 once lines repeat
    # and a null product drops out) and one cart of size 0 in the next month.
    rows = [(1, 10, "2024-01-03"), (1, 10, "2024-01-03"),
            (2, 10, "2024-01-05"), (2, 11, "2024-01-05"),
            (3, 12, "2024-01-09"), (3, 13, "2024-01-09"), (3, None, "2024-01-09"),
            (4, 1, "2024-01-10"), (4, 2, "2024-01-10"), (4, 3, "2024-01-10"),
            (4, 4, "2024-01-10"), (4, 5, "2024-01-10"),
            (5, None, "2024-02-01"), (None, 7, "2024-02-01"), (6, 8, None)]
    fact = spark.createDataFrame(rows, "cart_id bigint, product_id bigint, order_date string") \
                .withColumn("order_date", F.to_date("order_date"))
    got = {r.order_month: tuple(r)[1:] for r in basket_ops.basket_size_trend(fact).collect()}
    assert got == {"2024-01": (4, 2.5, 2.0, 5), "2024-02": (1, 0.0, 0.0, 0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pair_counts_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    df = analytics.product_pair_counts(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql("product_pair_counts"))


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("min_carts", [2, 5])
def test_pair_counts_match_brute_force(spark, request, set_counts, which, min_carts):
    folder = request.getfixturevalue(which)
    counts, _ = set_counts[folder]
    want = sorted((a, b, n) for (a, *rest), n in counts.items()
                  for b in rest if len(rest) == 1 and n >= min_carts)
    got = sorted(tuple(r) for r in analytics.product_pair_counts(spark, folder, min_carts).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("min_support", [0.001, 0.004])
def test_frequent_itemsets_match_brute_force(spark, request, set_counts, which, min_support):
    folder = request.getfixturevalue(which)
    counts, n = set_counts[folder]
    want = sorted((items, c) for items, c in counts.items() if c >= min_support * n)
    df = analytics.frequent_itemsets(spark, folder, min_support)
    got = sorted((tuple(r["items"]), r["n_carts"]) for r in df.collect())
    assert got == want
    assert all(abs(r["support"] - r["n_carts"] / n) < 1e-12 for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_association_rules_match_brute_force(spark, request, set_counts, which):
    folder = request.getfixturevalue(which)
    counts, n = set_counts[folder]
    min_support, min_confidence = 0.002, 0.1
    want = {}
    for items, c in counts.items():
        if len(items) < 2 or c < min_support * n:
            continue
        for item in items:
            ante = tuple(i for i in items if i != item)
            conf = c / counts[ante]
            if conf >= min_confidence:
                want[(ante, item)] = (conf, c / n, conf / (counts[(item,)] / n))
    df = analytics.association_rules(spark, folder, min_support, min_confidence)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["support"], r["lift"])
           for r in df.collect()}
    assert df.count() == len(got)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-12)


def test_rules_skip_sets_below_support(spark):
    rows = [(1, [1, 2]), (2, [1, 2]), (3, [1, 3]), (4, [])]
    basket_df = spark.createDataFrame(rows, "cart_id bigint, items array<bigint>")
    sets = basket_ops.mine_sets(basket_df, 2.0, 4)
    got = sorted((tuple(r["items"]), r["n_carts"]) for r in sets.collect())
    assert got == [((1,), 3), ((1, 2), 2), ((2,), 2)]
    rules = basket_ops.rules_from_sets(sets, 4, 0.0).collect()
    assert sorted((tuple(r["antecedent"]), r["consequent"]) for r in rules) == [((1,), 2), ((2,), 1)]
    by_key = {(tuple(r["antecedent"]), r["consequent"]): r for r in rules}
    assert by_key[((1,), 2)]["confidence"] == pytest.approx(2 / 3)
    assert by_key[((2,), 1)]["lift"] == pytest.approx(1.0 / (3 / 4))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_buyers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(((c, (b, n)) for c, b, n in duck(folder).execute(
        "SELECT p.category, count(DISTINCT f.user_id), count(*) FROM order_fact f "
        "JOIN product_dim p USING (product_id) GROUP BY p.category").fetchall()))
    got = {r["category"]: (r["approx_buyers"], r["n_lines"])
           for r in analytics.approx_buyers_per_category(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for category, (buyers, lines) in exact.items():
        assert got[category][1] == lines
        assert abs(got[category][0] - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    amounts = {}
    for category, amount in duck(folder).execute(
            "SELECT p.category, CAST(f.total_amount AS DOUBLE) FROM order_fact f "
            "JOIN product_dim p USING (product_id) WHERE f.total_amount IS NOT NULL").fetchall():
        amounts.setdefault(category, []).append(amount)
    got = analytics.approx_amount_quantiles(spark, folder).collect()
    assert {r["category"] for r in got} == amounts.keys()
    for r in got:
        values = np.sort(np.array(amounts[r["category"]]))
        n = len(values)
        assert r["n_lines"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(values, r[col], side="left")
            hi = np.searchsorted(values, r[col], side="right")
            assert hi > lo, "estimate is not one of the amounts"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("share", [0.01, 0.003])
def test_best_sellers_bounds(spark, request, which, share):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    units = dict(con.execute(
        "SELECT product_id, sum(quantity) FROM order_fact WHERE quantity > 0 "
        "AND product_id IS NOT NULL GROUP BY product_id").fetchall())
    total = con.execute("SELECT sum(quantity) FROM order_fact WHERE quantity > 0").fetchone()[0]
    got = {r["product_id"]: r["approx_units"]
           for r in analytics.approx_best_sellers(spark, folder, share).collect()}
    for product, u in units.items():
        if u >= share * total:
            assert product in got
    for product, est in got.items():
        assert units[product] >= (share - 0.001) * total
        assert units[product] - 0.001 * total <= est <= units[product]


def test_best_sellers_are_exact_sums_over_any_number_of_products(spark):
    # Skewed made-up units: one product holds most, thousands hold one each.
    rows = [(1, 50)] * 60 + [(p, 1) for p in range(2, 2602)] + [(None, 7), (3, None), (4, -2)]
    fact = spark.createDataFrame(rows, "product_id bigint, quantity int").repartition(3)
    from tillroll.operators import sketches
    assert [tuple(r) for r in sketches.approx_best_sellers(fact, share=0.3).collect()] == [(1, 3000)]
    total = 3000 + 2600 + 7
    low = sketches.approx_best_sellers(fact, share=1 / total).collect()
    assert len(low) == 2601


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sample_is_repeatable_unchanged_and_sized(spark, request, which):
    folder = request.getfixturevalue(which)
    first = analytics.sample_order_facts(spark, folder, fraction=0.2, seed=5)
    second = analytics.sample_order_facts(spark, folder, fraction=0.2, seed=5)
    assert sorted(first.collect()) == sorted(second.collect())
    other = analytics.sample_order_facts(spark, folder, fraction=0.2, seed=6)
    assert sorted(first.collect()) != sorted(other.collect())
    fact = read_table(spark, folder, "order_fact")
    products = read_table(spark, folder, "product_dim").select("product_id", "category")
    full = fact.join(products, "product_id", "left").select(*fact.columns, "category")
    assert first.exceptAll(full).count() == 0
    counts = {r["category"]: r["count"] for r in full.groupBy("category").count().collect()}
    kept = {r["category"]: r["count"] for r in first.groupBy("category").count().collect()}
    for category, n in counts.items():
        bound = 4 * math.sqrt(n * 0.2 * 0.8) + 1
        assert abs(kept.get(category, 0) - n * 0.2) <= bound


def test_sample_with_rates_per_category(spark, small):
    fact = read_table(spark, small, "order_fact")
    products = read_table(spark, small, "product_dim")
    df = sampling.stratified_sample(fact, products, 0.0, 3, fractions={"toys": 1.0})
    cats = {r["category"] for r in df.select("category").distinct().collect()}
    n_toys = fact.join(products.where("category = 'toys'"), "product_id").count()
    assert cats <= {"toys"} and df.count() == n_toys


@pytest.mark.parametrize("which", ["small", "odd"])
def test_segments_cover_buyers_and_features_are_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    df = analytics.customer_segments(spark, folder, k=4)
    want = duck(folder).execute(
        "SELECT f.user_id, count(DISTINCT f.cart_id), count(*), coalesce(sum(f.quantity), 0), "
        "CAST(coalesce(sum(f.total_amount), 0) AS DOUBLE), "
        "date_diff('day', max(f.order_date), (SELECT max(order_date) FROM order_fact) + 1), "
        "(SELECT min(city) FROM user_dim u WHERE u.user_id = f.user_id) "
        "FROM order_fact f WHERE f.user_id IS NOT NULL GROUP BY f.user_id").fetchall()
    got = {r["user_id"]: r for r in df.collect()}
    assert len(got) == df.count() == len(want)
    for user, carts, lines, units, revenue, recency, city in want:
        r = got[user]
        assert (r["n_carts"], r["n_lines"], r["units"], r["recency_days"], r["city"]) == \
               (carts, lines, units, recency, city)
        assert float(r["revenue"]) == pytest.approx(revenue)
    assert {r["segment"] for r in got.values()} <= set(range(4))


def test_segments_are_nearest_centres_ordered_by_revenue(spark, small):
    from pyspark.sql import functions as F

    from tillroll.operators import segments

    fact = read_table(spark, small, "order_fact")
    users = read_table(spark, small, "user_dim")
    features = segments.customer_features(fact, users, F.lit("2025-01-01"))
    rows = features.select(*segments.FEATURES).collect()
    x = np.array([list(r) for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    out = segments.customer_segments(fact, users, 3, 7, F.lit("2025-01-01"))
    joined = out.join(features.select("user_id", *segments.FEATURES), "user_id").collect()
    by_segment = {}
    for r in joined:
        by_segment.setdefault(r["segment"], []).append([r[c] for c in segments.FEATURES])
    centres = {s: ((np.array(v) - x.mean(axis=0)) / x.std(axis=0, ddof=1)).mean(axis=0)
               for s, v in by_segment.items()}
    revenue_order = sorted(centres, key=lambda s: centres[s][0])
    assert revenue_order == sorted(centres)
    # Each customer sits with the centre nearest to it (k-means' fixed point).
    for r in joined:
        point = (np.array([r[c] for c in segments.FEATURES]) - x.mean(axis=0)) / x.std(axis=0, ddof=1)
        dists = {s: np.linalg.norm(point - c) for s, c in centres.items()}
        assert dists[r["segment"]] <= min(dists.values()) + 1e-6
    assert len(z) == len(joined)


def test_recommendations_are_top_scores_of_the_factors(spark, small):
    fact = read_table(spark, small, "order_fact")
    strength = recommendations.purchase_strength(fact).cache()
    model = recommendations.fit_recommender(strength, rank=8, max_iter=5)
    got = recommendations.recommend(model, strength, k=5).collect()
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    item_ids = np.array(sorted(items))
    matrix = np.stack([items[i] for i in item_ids])
    bought = {(r["user"], r["item"]) for r in strength.collect()}
    per_user = {}
    for r in got:
        per_user.setdefault(r["user_id"], []).append(r)
    assert per_user.keys() == users.keys()
    for user, recs in per_user.items():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, 6))
        scores = matrix @ users[user]
        best = np.sort(scores)[::-1][:5]
        assert [r["score"] for r in recs] == pytest.approx(best.tolist(), rel=1e-4, abs=1e-5)
        for r in recs:
            assert r["already_bought"] == ((user, r["product_id"]) in bought)


def test_best_products_equal_all_scores_but_score_few(spark, monkeypatch):
    # Made-up factors in 40 groups, some negative; a third of the products have equal factors.
    monkeypatch.setattr(recommendations, "CELL", 16)
    monkeypatch.setattr(recommendations, "SEARCHES", 50)
    monkeypatch.setattr(recommendations, "STRONG", 5)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6))
    products = (centres[rng.integers(0, 40, 900)] + rng.normal(scale=0.1, size=(900, 6))).astype(np.float32)
    products[:300] = products[0]
    users = (centres[rng.integers(0, 40, 200)]).astype(np.float32)
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, features array<float>") for m in (users, products)]
    cells = [r["n"] for r in recommendations.product_cells(frames[1]).groupBy("cell").agg(F.count("id").alias("n")).collect()]
    assert sum(cells) == 900 and max(cells) < 100
    for k, items in ((7, frames[1]), (7, frames[1].where("id < 4"))):
        found = {}
        for r in recommendations.best_products(frames[0], items, k).orderBy("user", "rank").collect():
            found.setdefault(r["user"], []).append(r)
        scores = users @ products[:items.count()].T
        for user, rows in found.items():
            assert [r["rank"] for r in rows] == list(range(1, min(k, scores.shape[1]) + 1))
            assert [r["score"] for r in rows] == pytest.approx(np.sort(scores[user])[::-1][:k].tolist(), rel=1e-4, abs=1e-5)
            assert len({r["item"] for r in rows}) == len(rows)
        assert len(found) == 200


def test_recommendations_find_held_out_purchases(spark):
    # Made-up purchases in two taste groups: users 0-29 buy products 0-9,
    # users 30-59 buy products 10-19.  One purchase per user is held out.
    rng = np.random.default_rng(3)
    rows, held = [], {}
    for user in range(60):
        group = range(0, 10) if user < 30 else range(10, 20)
        picks = rng.choice(list(group), size=6, replace=False)
        held[user] = int(picks[0])
        for cart, product in enumerate(picks[1:]):
            rows.append((user * 100 + cart, user, int(product), 1))
    fact = spark.createDataFrame(rows, "cart_id bigint, user_id bigint, product_id bigint, quantity int")
    # Ids beyond 32 bits come back unchanged.
    wide = fact.selectExpr("cart_id", "user_id + (1L << 40) AS user_id", "product_id - (1L << 40) AS product_id", "quantity")
    recs = recommendations.product_recommendations(wide, k=10, rank=4, max_iter=10).selectExpr(
        "user_id - (1L << 40) AS user_id", "product_id + (1L << 40) AS product_id", "already_bought")
    fresh = recs.where("NOT already_bought").collect()
    hits = sum(1 for r in fresh if held[r["user_id"]] == r["product_id"])
    in_group = sum(1 for r in fresh if (r["user_id"] < 30) == (r["product_id"] < 10))
    assert in_group >= 0.9 * len(fresh)
    # Random suggestions from the 15 unbought products would find about a third.
    assert hits >= 0.8 * len(held)


def _forecast_brute_force(folder):
    import datetime as dt

    con = duck(folder)
    rows = con.execute(
        "SELECT p.category, date_trunc('month', f.order_date), sum(coalesce(f.quantity, 0)) "
        "FROM order_fact f JOIN product_dim p USING (product_id) "
        "WHERE f.order_date IS NOT NULL GROUP BY ALL").fetchall()
    first, last = con.execute(
        "SELECT min(order_date), max(order_date) FROM order_fact").fetchone()
    def add(d, n):
        t = d.year * 12 + d.month - 1 + n
        return dt.date(t // 12, t % 12 + 1, 1)
    open_month = (last + dt.timedelta(days=1)).month == last.month
    target = last.replace(day=1) if open_month else add(last.replace(day=1), 1)
    start = first.replace(day=1)
    months = []
    m = start
    while m < target:
        months.append(m)
        m = add(m, 1)
    series = {}
    for category, month, units in rows:
        series.setdefault(category, {})[month.date() if hasattr(month, "date") else month] = units
    out = {}
    t = np.arange(len(months), dtype=float)
    for category, by_month in series.items():
        y = np.array([float(by_month.get(m, 0)) for m in months])
        slope, intercept = np.polyfit(t, y, 1)
        resid = [y[i] - (intercept + slope * t[i]) for i, m in enumerate(months) if m.month == target.month]
        seasonal = float(np.mean(resid)) if resid else 0.0
        trend = intercept + slope * len(months)
        out[category] = (target, max(trend + seasonal, 0.0), trend, seasonal,
                         int(by_month.get(months[-1], 0)), len(months))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _forecast_brute_force(folder)
    got = {r["category"]: r for r in analytics.category_demand_forecast(spark, folder).collect()}
    assert got.keys() == want.keys()
    for category, (month, units, trend, seasonal, last, n) in want.items():
        r = got[category]
        assert r["forecast_month"] == month and r["n_months"] == n
        assert r["last_month_units"] == last
        assert [r["forecast_units"], r["trend_units"], r["seasonal_units"]] == \
               pytest.approx([units, trend, seasonal], rel=1e-6, abs=1e-6)
