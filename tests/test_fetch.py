"""Fetching documents from their addresses, all or nothing."""

import json
import os

import pytest

from tillroll.plans.payloads import FetchFailed, fetch_snapshots
from tillroll.sources.fetch import AddressReader, AddressSource

# Made-up documents: odd spacing, escapes, unknown fields, line ends of both kinds.
BODIES = {"products": b'[{"id": 1, "t": "\\u00e9\xc3\xa9 \\n"},\r\n 7, null]\n', "carts": b"[]", "users": b' [ NaN ]\t\r\n\n'}


class CountedReader(AddressReader):
    def read(self, partition):
        with open(f"{partition.url.removeprefix('file://')}.reads", "a") as log:
            log.write("x")
        yield from super().read(partition)


class CountedSource(AddressSource):
    def reader(self, schema):
        return CountedReader(json.loads(self.options["addresses"]), 5)


def place(folder, bodies):
    os.makedirs(folder, exist_ok=True)
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(body)
    return {name: f"file://{os.path.join(folder, name)}" for name in bodies}


def landed(lake):
    return {name: open(os.path.join(lake, "raw", f"{name}.json"), "rb").read() for name in BODIES}


def test_bodies_land_unchanged_and_are_read_once(spark, scratch):
    lake, there = os.path.join(scratch, "lake"), os.path.join(scratch, "there")
    got = fetch_snapshots(spark, place(there, BODIES), lake, CountedSource)
    assert {(r.entity, r.n_records, r.body.encode()) for r in got.collect()} == {
        ("products", 3, BODIES["products"]), ("carts", 0, b"[]"), ("users", 1, BODIES["users"])}
    assert landed(lake) == BODIES and set(os.listdir(os.path.join(lake, "raw"))) >= {"products.json", "carts.json", "users.json"}
    assert all(open(os.path.join(there, f"{name}.reads")).read() == "x" for name in BODIES)
    newer = BODIES | {"carts": b'[{"id": 5}]'}
    fetch_snapshots(spark, place(there, newer), lake)
    assert landed(lake) == newer


@pytest.mark.parametrize("bad", [None, b"", b"{}", b"[1", b"[1] [2]", b"\xff[]"])
def test_one_bad_address_leaves_the_earlier_files(spark, scratch, bad):
    lake, there = os.path.join(scratch, "lake"), os.path.join(scratch, "there")
    fetch_snapshots(spark, place(there, BODIES), lake)
    addresses = place(there, {"products": b"[]", "carts": bad or b"", "users": b"[]"})
    if bad is None:
        addresses["carts"] += "-nowhere"
    with pytest.raises(FetchFailed, match="carts from"):
        fetch_snapshots(spark, addresses, lake)
    assert landed(lake) == BODIES
