"""Typed access to parsed JSON values.

Response bodies are parsed once into VARIANT values, which keep each token's
JSON type (integer, decimal, double, string, object...).  The helpers below
apply a declared field type to a value at a path: a field of the wrong JSON
type gives null instead of a silent conversion, so the string "3" is not the
integer 3, while the integral number 3.0 is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def json_array(body: Column) -> Column:
    """The elements of a body holding exactly one JSON array, else null.

    Strict JSON apart from bare NaN tokens; truncated text, a top-level
    object, empty text, bare infinities or text after the array give null.
    Of a repeated key the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.btrim(body, F.lit(" \t\n\r"))
    # Inside an outer array, anything before or after the body's own array
    # either breaks the JSON or makes a second element.
    outer = F.from_json(F.concat(F.lit('{"a":['), body, F.lit("]}")), "a array<array<variant>>", READ_OPTIONS)["a"]
    # The reader also takes bare infinities; strings are blanked out to look for them.
    bare = F.regexp_replace(F.regexp_replace(body, r"\\.", ""), '"[^"]*+"', "")
    infinite = (body.contains("Infinity") | body.contains("INF")) & bare.rlike("Infinity|INF")
    return F.when(text.startswith("[") & text.endswith("]") & (F.size(outer) == 1) & ~infinite, outer[0])


def value_at(value: Column, path: str) -> Column:
    return F.variant_get(value, path, "variant") if path != "$" else value


def json_type(value: Column, path: str = "$") -> Column:
    """The JSON type name of the value at ``path`` (OBJECT<..>, STRING, BIGINT...), null when absent."""
    return F.schema_of_variant(value_at(value, path))


def is_object(value: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(value, path).startswith("OBJECT<"), F.lit(False))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL(")


def json_string(value: Column, path: str) -> Column:
    """A JSON string as is; any other type gives null."""
    return F.when(json_type(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def json_integer(value: Column, path: str, dtype: str = "bigint",
                 from_text: bool = False) -> Column:
    """An integral JSON number (3 or 3.0) as ``dtype``; null when fractional or out of range.

    With ``from_text`` a string holding an integer is accepted as well.
    """
    kind = json_type(value, path)
    exact = F.try_variant_get(value, path, "decimal(38,6)")
    number = F.when(_is_number(kind) & (exact == F.floor(exact)), exact.try_cast(dtype))
    if not from_text:
        return number
    text = F.try_variant_get(value, path, "string")
    return F.when(kind == "STRING", F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))) \
            .otherwise(number)


def json_double(value: Column, path: str, from_text: bool = True) -> Column:
    """A JSON number, or a string holding a decimal number, as double; NaN gives null."""
    kind = json_type(value, path)
    number = F.when(_is_number(kind), F.try_variant_get(value, path, "double"))
    if from_text:
        text = F.try_variant_get(value, path, "string")
        number = F.when(kind == "STRING", F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))) \
                  .otherwise(number)
    return F.when(~F.isnan(number), number)


def extra_fields(value: Column, known: list[str]) -> Column:
    """The object's fields outside ``known`` as JSON object text; null when there are none."""
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    rest = F.map_filter(fields, lambda k, v: ~k.isin(*known))
    return F.when(F.size(rest) > 0, F.to_json(rest))


def json_kind(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .otherwise("number"))


def json_children(path: Column, value: Column) -> Column:
    """What lies directly in an object or array, as (path, value) pairs; null for other values.

    A field adds its name to the path after a dot, an element of an array ``[]``.
    The outermost value has a null path.
    """
    kind = json_kind(value)
    prefix = F.coalesce(F.concat(path, F.lit(".")), F.lit(""))
    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda e: F.struct(
        F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: F.struct(
        F.concat(F.coalesce(path, F.lit("")), F.lit("[]")).alias("path"), e.alias("value")))
    return F.when(kind == "object", fields).when(kind == "array", elements)


def json_types(value: Column, levels: int) -> Column:
    """(open, seen): the distinct (path, type) of all values inside, and what is left to open ``levels`` levels down."""
    start = F.struct(F.array(F.struct(F.lit(None).cast("string").alias("path"), value.alias("value"))).alias("open"),
                     F.array().cast("array<struct<path:string,type:string>>").alias("seen"))

    def open_level(state, _):
        inside = F.transform(state["open"], lambda v: json_children(v["path"], v["value"]))
        types = F.transform(state["open"], lambda v: F.struct(v["path"].alias("path"), json_kind(v["value"]).alias("type")))
        return F.struct(F.flatten(F.filter(inside, lambda v: v.isNotNull())).alias("open"),
                        F.array_union(state["seen"], types).alias("seen"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), start, open_level)
