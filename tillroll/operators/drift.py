"""Which fields and types landed bodies really hold, against the schemas declared for them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from tillroll.functions.json import json_types
from tillroll.operators.common import stored

LEVELS = 8


def declared_paths(kind: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """(path, JSON type) of every field of a schema."""
    if isinstance(kind, T.StructType):
        if path:
            yield path, "object"
        for field in kind.fields:
            yield from declared_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, T.ArrayType):
        yield path, "array"
        yield from declared_paths(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.NumericType):
        yield path, "number"
    else:
        yield path, "boolean" if isinstance(kind, T.BooleanType) else "string"


def found_types(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(entity, path, type, n_records, first_fetched, last_fetched) over JSON objects ``el`` of any depth.

    A record counts once for each type at a path, however many elements of a list
    have it.  Records are opened in place, without a shuffle; only where one is
    deeper than ``levels`` are all read again with twice as many.
    """
    opened = records.select("entity", "fetched_at", json_types(F.col("el"), levels).alias("found"))
    deeper = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("deeper").alias("type")))
    counted = stored(opened.select("entity", "fetched_at", F.explode(F.when(F.size("found.open") > 0, deeper)
                                                                     .otherwise(F.col("found.seen"))).alias("at"))
                     .groupBy("entity", "at.path", "at.type")
                     .agg(F.count(F.lit(1)).alias("n_records"), F.min("fetched_at").alias("first_fetched"),
                          F.max("fetched_at").alias("last_fetched")), "found-types")
    if not counted.where("type = 'deeper' AND path IS NULL").isEmpty():
        return found_types(records, 2 * levels)
    return counted.where("path IS NOT NULL")


def schema_drift(records: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """The types found, each with whether the entity's schema expects it; a null fits every declared path."""
    declared = [(entity, *at) for entity, schema in schemas.items() for at in declared_paths(schema)]
    declared += [(entity, path, "null") for entity, path, _ in declared]
    known = records.sparkSession.createDataFrame(declared, "entity string, path string, type string").withColumn("_known", F.lit(True))
    return (found_types(records).join(known, ["entity", "path", "type"], "left")
            .select("entity", "path", "type", "n_records", "first_fetched", "last_fetched",
                    F.col("_known").isNotNull().alias("expected")))
