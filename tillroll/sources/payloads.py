"""Landed API response bodies: the raw zone, readability and typed parsing.

A fetch lands as one row: payload id, entity, fetch time, HTTP status and
the body text.  A body is readable when the status is 200 and the text is
one JSON array.  Parsing applies a declared schema field by field on VARIANT
values (see ``tillroll.functions.json``), so nothing is inferred and each
element becomes one typed row, tagged with its position in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tillroll.functions.json import (
    extra_fields, is_object, json_array, json_double, json_integer, json_string,
)

RAW_ZONE = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("fetch_date", T.DateType()),
])

PRODUCT_FIELDS = ["id", "title", "price", "description", "category", "image", "rating"]


def with_elements(payloads: DataFrame) -> DataFrame:
    """Adds ``elements``: the parsed array of a readable payload, else null."""
    return payloads.withColumn(
        "elements", F.when(F.col("status") == 200, json_array(F.col("body"))))


def unreadable_counts(payloads: DataFrame, entity: str) -> DataFrame:
    """One row: how many payloads of the entity there are, and how many of them can't be read."""
    parsed = with_elements(payloads.where(F.col("entity") == entity))
    return parsed.agg(F.count(F.lit(1)).alias("n_payloads"), F.count_if(F.col("elements").isNull()).alias("n_unreadable"))


def objects(payloads: DataFrame, pos_name: str, *keep: str) -> DataFrame:
    """(kept columns, position, el) for each JSON object in the arrays of the readable payloads."""
    rows = with_elements(payloads).where(F.col("elements").isNotNull())
    exploded = rows.select(*keep, F.posexplode("elements").alias(pos_name, "el"))
    return exploded.where(is_object(F.col("el"))).withColumn(pos_name, F.col(pos_name).cast("int"))


def _elements(payloads: DataFrame, entity: str, pos_name: str, *keep: str) -> DataFrame:
    return objects(payloads.where(F.col("entity") == entity), pos_name, "payload_id", *keep)


def product_columns(el: Column) -> list[Column]:
    return [
        json_integer(el, "$.id").alias("id"),
        json_string(el, "$.title").alias("title"),
        json_double(el, "$.price").alias("price"),
        json_string(el, "$.description").alias("description"),
        json_string(el, "$.category").alias("category"),
        json_string(el, "$.image").alias("image"),
        json_double(el, "$.rating.rate").alias("rating_rate"),
        json_integer(el, "$.rating.count", "int").alias("rating_count"),
    ]


def parse_products(payloads: DataFrame) -> DataFrame:
    """One typed row per product object of the readable product payloads."""
    el = _elements(payloads, "products", "item_pos")
    return el.select("payload_id", "item_pos", *product_columns(F.col("el")))


def parse_carts(payloads: DataFrame, *keep: str) -> DataFrame:
    """One row per cart object, its items kept in order as typed structs; ``keep`` adds columns of the payload."""
    el = _elements(payloads, "carts", "cart_pos", *keep)
    v = F.col("el")
    listed = F.when(F.startswith(F.schema_of_variant(F.variant_get(v, "$.products", "variant")),
                                 F.lit("ARRAY<")),
                    F.try_variant_get(v, "$.products", "array<variant>"))
    items = F.transform(listed, lambda item: F.struct(
        json_integer(item, "$.productId", from_text=True).alias("product_id"),
        json_integer(item, "$.quantity", "int", from_text=True).alias("quantity")))
    return el.select(*keep, "payload_id", "cart_pos",
                     json_integer(v, "$.id").alias("id"),
                     json_integer(v, "$.userId").alias("user_id"),
                     json_string(v, "$.date").alias("date"),
                     items.alias("items"))


def parse_users(payloads: DataFrame) -> DataFrame:
    """One row per user object: id, username, email and the address city."""
    el = _elements(payloads, "users", "user_pos")
    v = F.col("el")
    return el.select("payload_id", "user_pos",
                     json_integer(v, "$.id").alias("id"),
                     json_string(v, "$.username").alias("username"),
                     json_string(v, "$.email").alias("email"),
                     json_string(v, "$.address.city").alias("city"))


def raw_products(elements: DataFrame) -> DataFrame:
    """Elements of raw product files (src_pos, value as JSON text) as typed rows with unknown fields kept.

    ``src_pos`` is the element's position in its file's array; fields
    outside the declared schema are kept as JSON text in ``extra``.
    """
    el = (elements.select("src_pos", json_array(F.concat(F.lit("["), "value", F.lit("]")))[0].alias("el"))
                  .where(is_object(F.col("el"))))
    v = F.col("el")
    return el.select(F.col("src_pos").cast("bigint").alias("src_pos"), *product_columns(v),
                     extra_fields(v, PRODUCT_FIELDS).alias("extra"))


def landing_counts(landed: DataFrame) -> DataFrame:
    """Per entity and fetch day: payloads, readable and unreadable ones, and array elements."""
    parsed = with_elements(landed)
    return (parsed.groupBy("entity", "fetch_date")
                  .agg(F.count(F.lit(1)).alias("n_payloads"),
                       F.count("elements").alias("n_readable"),
                       F.count_if(F.col("elements").isNull()).alias("n_unreadable"),
                       F.coalesce(F.sum(F.size("elements")), F.lit(0)).cast("bigint").alias("n_records")))


def to_raw_zone(payloads: DataFrame) -> DataFrame:
    """Payload rows in the raw-zone layout, keyed by entity and fetch date."""
    return payloads.select("payload_id", "fetched_at", "status", "body", "entity",
                           F.to_date("fetched_at").alias("fetch_date"))


def unreadable(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be read, with their id, status and fetch day."""
    return (with_elements(to_raw_zone(payloads)).where(F.col("elements").isNull())
            .select("payload_id", "entity", "status", "fetched_at", "fetch_date"))
