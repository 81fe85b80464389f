"""Values as they stood on a day, from a table of dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def values_on_days(asked: DataFrame, versions: DataFrame, key: str, day: str, value: str, order: list[str]) -> DataFrame:
    """(key, day, value) for each different (key, day) in ``asked``: the last version of the key by the end of that day.

    ``versions`` holds (key, day, value) and the ``order`` columns that tell which
    version of a day is the last.  Both sides are first reduced to one row for each key
    and day, then merged in time order, so that the work for a key grows with its
    days and not with its rows.  Days before the first version give a null value.
    """
    known = versions.groupBy(key, day).agg(F.max_by(F.struct(value), F.struct(*order)).alias("_version"))
    merged = (asked.select(key, day).distinct().withColumn("_version", F.lit(None).cast(known.schema["_version"].dataType))
              .withColumn("_asked", F.lit(True)).unionByName(known.withColumn("_asked", F.lit(False))))
    so_far = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return (merged.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_asked")
            .select(key, day, F.col(f"_version.{value}").alias(value)))
