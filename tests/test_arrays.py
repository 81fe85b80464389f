"""Elements of JSON array files, whatever the size of the splits."""

import json
import os
import random

import pytest

from tillroll.functions.json import json_array
from tillroll.sources.arrays import array_elements

# Made-up file contents: the first group holds one array each, the second does not.
ARRAYS = ['[]', ' [ ] ', '[1]', '[null, "a,b", [1, [2, {"c": "]"}]], {"d": "\\", {["}]', '[{"a": 1}, {"a": {"b": [1, 2, 3]}}]\n',
          '["\\\\", "x\\\\\\"", ",,,", {"é,ü": "日本, \U0001f600"}]']
BROKEN = ['', '   ', '[1, 2', '[1],', '[1,]', '[,1]', '[1] [2]', '[1],[2]', '{"a": [1, 2]}', '[1, oops, 3]', '["a]', '[1]]', '﻿[1, 2]', 'a,b',
          '[1, "a\\,b"]', '[Infinity, 1]']


def value(rng, depth=0):
    kind = rng.randrange(6 if depth < 3 else 4)
    if kind < 2:
        return rng.choice([None, True, 3, -2.5e3, ""])
    if kind < 4:
        return "".join(rng.choice('a,"\\[]{}:é \n') for _ in range(rng.randrange(12)))
    if kind == 4:
        return [value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {f"k{i},": value(rng, depth + 1) for i in range(rng.randrange(4))}


@pytest.mark.parametrize("split", [70, 1 << 27])
def test_elements_do_not_depend_on_the_splits(spark, scratch, split):
    rng = random.Random(split)
    bodies = ARRAYS + BROKEN + [json.dumps([value(rng) for _ in range(25)], ensure_ascii=i == 0) for i in range(2)]
    for i, body in enumerate(bodies):
        with open(os.path.join(scratch, f"{i:02}.json"), "w", encoding="utf-8", newline="") as file:
            file.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {}
        for row in array_elements(spark, scratch).collect():
            got.setdefault(int(row.path[-7:-5]), {})[row.src_pos] = json.loads(row.value)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, value string")
    readable = {r.i for r in whole.where(json_array(whole.value).isNotNull()).collect()}
    assert readable == set(range(len(ARRAYS))) | set(range(len(ARRAYS) + len(BROKEN), len(bodies)))
    assert got == {i: dict(enumerate(json.loads(bodies[i]))) for i in readable if json.loads(bodies[i])}
