import collections
import json
import os

import pytest
from pyspark.sql import Row, functions as F

from tests import payload_oracle as oracle
from tests.helpers import _norm, rows_of
from tillroll.plans import payloads
from tillroll.sources import payloads as pl


def _payload_rows(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "api_payloads.parquet"))
    return [tuple(r) for r in df.select("payload_id", "entity", "status", "body").collect()]


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _items(rows):
    return [r[:-1] + (None if r[-1] is None else tuple(tuple(i) for i in r[-1]),) for r in rows]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parsed_products_match_plain_json_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(payloads.parse_product_payloads(spark, folder))
    assert got == _sorted(oracle.products(_payload_rows(spark, folder)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parsed_carts_match_plain_json_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    got = payloads.parse_cart_payloads(spark, folder).collect()
    want = oracle.carts(_payload_rows(spark, folder))
    assert _sorted(_items([tuple(r) for r in got])) == _sorted(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parsed_users_match_plain_json_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(payloads.parse_user_payloads(spark, folder))
    assert got == _sorted(oracle.users(_payload_rows(spark, folder)))


# Made-up bodies for the test: odd tokens, wrong types, truncated and trailing text.
EDGE_BODIES = [
    (1, "products", 200, '[{"id": 3.0, "price": "12.50", "title": 5, "rating": null, "x": [1]},'
                         ' 7, null, {"id": "4", "price": NaN, "rating": {"rate": 4.5, "count": 2.5}}]'),
    (2, "products", 200, '[{"id": 1, "price": 1.5}'),
    (3, "products", 200, '{"id": 1}'),
    (4, "products", 200, ''),
    (5, "products", 200, '[{"id": 9}] trailing'),
    (6, "products", 503, '[{"id": 10}]'),
    (7, "carts", 200, '[{"id": 1, "userId": null, "date": 20240101, "products": [{"productId": "8",'
                      ' "quantity": "x"}, 3, {"quantity": 2.0}]}, {"id": 2}, {"id": 3, "products": []}]'),
    (8, "users", 200, '[{"id": 5, "username": " Ann ", "email": "A@B.test", "address": {"city": null}},'
                      ' {"id": 6, "address": "nowhere"}, {"id": 7, "address": {"city": "Øst"}}]'),
]


def _edge_frame(spark):
    return spark.createDataFrame(
        [Row(payload_id=p, entity=e, status=s, body=b, fetched_at=None) for p, e, s, b in EDGE_BODIES],
        "payload_id bigint, entity string, status int, body string, fetched_at timestamp_ntz")


def test_edge_bodies_follow_the_declared_types(spark):
    df = _edge_frame(spark)
    rows = [(p, e, s, b) for p, e, s, b in EDGE_BODIES]
    assert rows_of(pl.parse_products(df)) == _sorted(oracle.products(rows))
    assert tuple(pl.unreadable_counts(df, "products").first()) == (6, 5)
    assert _sorted(_items([tuple(r) for r in pl.parse_carts(df).collect()])) == \
        _sorted(oracle.carts(rows))
    assert rows_of(pl.parse_users(df)) == _sorted(oracle.users(rows))


def test_landing_keeps_every_body_and_replaces_a_rerun_day(spark, odd, scratch):
    src = spark.read.parquet(os.path.join(odd, "api_payloads.parquet"))
    raw, quarantine = os.path.join(scratch, "raw"), os.path.join(scratch, "quarantine")
    counts = payloads.land_payloads(src, raw, quarantine)
    landed = payloads.read_raw_zone(spark, raw)
    pairs = collections.Counter(tuple(r) for r in landed.select("entity", "body").collect())
    assert pairs == collections.Counter(tuple(r) for r in src.select("entity", "body").collect())
    # The counts split the payloads and agree with a plain reading of each body.
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in src.collect():
        key = (r.entity, r.fetched_at.date())
        items = oracle.elements(r.status, r.body)
        want[key][0] += 1
        want[key][1 if items is not None else 2] += 1
        want[key][3] += len(items or [])
    got = {(r.entity, r.fetch_date): [r.n_payloads, r.n_readable, r.n_unreadable, r.n_records]
           for r in counts.collect()}
    assert got == dict(want)
    assert spark.read.json(quarantine).count() == sum(v[2] for v in want.values())
    n_landed = landed.count()
    # Landing one day again replaces that day's files instead of adding to them.
    day = src.select(F.to_date("fetched_at").alias("d")).first().d
    payloads.land_payloads(src.where(F.to_date("fetched_at") == day), raw, quarantine)
    assert payloads.read_raw_zone(spark, raw).count() == n_landed


def test_raw_zone_products_keep_unknown_fields(spark, odd):
    df = payloads.read_raw_zone_products(spark, odd)
    src = spark.read.parquet(os.path.join(odd, "api_payloads.parquet"))
    rows = [r for r in src.collect() if r.entity == "products"
            and oracle.elements(r.status, r.body) is not None]
    latest = max(rows, key=lambda r: (r.fetched_at, r.payload_id))
    want = []
    for pos, el in enumerate(oracle.elements(latest.status, latest.body)):
        if isinstance(el, dict):
            extra = {k: v for k, v in el.items() if k not in
                     {"id", "title", "price", "description", "category", "image", "rating"}}
            want.append((pos,) + oracle.product_row(el) + (extra or None,))
    got = [tuple(r)[:-1] + (None if r.extra is None else json.loads(r.extra),) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_one_strict_array_is_readable(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.json import json_array
    # Made-up response bodies: the first five hold one array, the others do not.
    bodies = ['[1]', ' [] ', '[NaN]', '[{"a":1,"a":2}]', '["Infinity \\" INF"]',
              '[1] [2]', '[1]]', '[1],', '[1],]', '[1],[2]', '[Infinity]', '[-INF]', '[1', '{"a":[1]}', '', 'null', "['a']"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i for r in rows.where(json_array(F.col("body")).isNotNull()).collect()}
    assert got == {0, 1, 2, 3, 4}
