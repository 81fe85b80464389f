"""Fields and types found in landed bodies, against a recursive reading."""

import datetime as dt
import json
import os

import pytest

from tests import payload_oracle as oracle
from tests.helpers import _norm, rows_of
from tillroll.operators.drift import declared_paths, found_types
from tillroll.plans import payloads
from tillroll.schemas import CARTS
from tillroll.sources.payloads import objects

SNAPSHOTS = ["products", "carts", "users"]


def kind(value):
    if value is None:
        return "null"
    names = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}
    return names[type(value)]


def inside(value, path=None):
    """Every (path, type) below a value."""
    if isinstance(value, dict):
        below = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
    else:
        below = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    return {(p, kind(v)) for p, v in below}.union(*(inside(v, p) for p, v in below))


def counted(rows):
    found = {}
    for entity, fetched_at, status, body in rows:
        for element in oracle.elements(status, body) or []:
            for at in inside(element) if isinstance(element, dict) else ():
                found.setdefault((entity, *at), []).append(fetched_at)
    return {at: (len(times), min(times), max(times)) for at, times in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_drift_equals_a_recursive_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(os.path.join(folder, "api_payloads.parquet")).select("entity", "fetched_at", "status", "body").collect()
    columns = {(entity, *at) for entity in SNAPSHOTS for at in declared_paths(
        spark.read.parquet(os.path.join(folder, f"{entity}.parquet")).drop("src_pos").schema)}
    paths = {c[:2] for c in columns}
    want = [(*at, *figures, at in columns or (at[2] == "null" and at[:2] in paths)) for at, figures in counted(rows).items()]
    got = payloads.payload_schema_drift(spark, folder)
    assert rows_of(got) == sorted((tuple(map(_norm, w)) for w in want), key=repr)


def test_odd_and_deep_bodies(spark):
    # Bodies made up for the test: repeated fields, names with dots, bare NaN, and nesting of 30 levels.
    deep = 1
    for level in range(15):
        deep = {"d": [deep, str(level)]}
    bodies = ['[{"a": 1, "a": {"b": NaN}, "a.b": "x", "": {"c": []}}, 5, {"a": [[1, "x"], [null, true, {"A": 2.5e300}]]}]',
              json.dumps([deep, {}]), "[]", "[1", '{"a": 1}']
    rows = [("made", dt.datetime(2024, 1, 1 + i), 200, body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "entity string, fetched_at timestamp_ntz, status int, body string")
    got = {(r.entity, r.path, r.type): tuple(r)[3:] for r in found_types(objects(frame, "pos", "entity", "fetched_at")).collect()}
    assert got == counted(rows)


def test_declared_paths_reach_into_lists():
    assert ("products[].quantity", "number") in set(declared_paths(CARTS)) and ("products[]", "object") in set(declared_paths(CARTS))
