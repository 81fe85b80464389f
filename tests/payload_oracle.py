"""A plain-Python statement of how landed bodies are read, used to check the Spark jobs.

It parses each body with ``json.loads`` (which accepts bare NaN tokens) and
applies the declared field types one value at a time.
"""

from __future__ import annotations

import json
import math
import re

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")


def elements(status, body):
    if status != 200 or body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def integer(value, bounds=INT64, from_text=False):
    if isinstance(value, bool):
        return None
    if isinstance(value, float):
        value = int(value) if math.isfinite(value) and value.is_integer() else None
    elif isinstance(value, str):
        value = int(value) if from_text and INTEGER_TEXT.fullmatch(value) else None
    elif not isinstance(value, int):
        value = None
    return value if value is not None and bounds[0] <= value <= bounds[1] else None


def number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, str):
        value = float(value) if DECIMAL_TEXT.fullmatch(value) else None
    elif isinstance(value, (int, float)):
        value = float(value)
    else:
        value = None
    return None if value is None or math.isnan(value) else value


def string(value):
    return value if isinstance(value, str) else None


def field(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def product_row(el):
    return (integer(el.get("id")), string(el.get("title")), number(el.get("price")),
            string(el.get("description")), string(el.get("category")), string(el.get("image")),
            number(field(el, "rating", "rate")),
            integer(field(el, "rating", "count"), INT32))


def products(rows):
    out = []
    for pid, entity, status, body in rows:
        if entity != "products":
            continue
        for pos, el in enumerate(elements(status, body) or []):
            if isinstance(el, dict):
                out.append((pid, pos) + product_row(el))
    return out


def carts(rows):
    out = []
    for pid, entity, status, body in rows:
        if entity != "carts":
            continue
        for pos, el in enumerate(elements(status, body) or []):
            if not isinstance(el, dict):
                continue
            listed = el.get("products")
            items = None
            if isinstance(listed, list):
                items = tuple((integer(field(i, "productId"), from_text=True),
                               integer(field(i, "quantity"), INT32, from_text=True)) for i in listed)
            out.append((pid, pos, integer(el.get("id")), integer(el.get("userId")),
                        string(el.get("date")), items))
    return out


def users(rows):
    out = []
    for pid, entity, status, body in rows:
        if entity != "users":
            continue
        for pos, el in enumerate(elements(status, body) or []):
            if isinstance(el, dict):
                out.append((pid, pos, integer(el.get("id")), string(el.get("username")),
                            string(el.get("email")), string(field(el, "address", "city"))))
    return out
