"""Small building blocks used across operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tillroll.session import checkpoint_dir


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on one executor's disk.
    """
    path = os.path.join(checkpoint_dir(frame.sparkSession), f"{name}-{uuid.uuid4().hex[:12]}")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def absent_keys(rows: DataFrame, key: str, dimension: DataFrame, dimension_key: str | None = None) -> DataFrame:
    """The values of ``key`` in ``rows`` that the dimension lacks, each flagged with ``_no_<key>``; null is none.

    They are written first: as their size is then known, Spark sends the usual few to
    every task instead of moving all rows to meet them.
    """
    known = dimension.select(F.col(dimension_key or key).alias(key))
    absent = rows.where(F.col(key).isNotNull()).select(key).distinct().join(known, key, "left_anti")
    return stored(absent, f"absent-{key}").withColumn(f"_no_{key}", F.lit(True))


def first_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str] | None = None,
                  last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, largest) ``order``.

    Built as a grouped ``min_by``/``max_by`` so Spark aggregates partially
    before the shuffle; a key holding a large share of the rows costs one
    small partial result per task, not one oversized group.
    """
    cols = [c for c in (cols or df.columns) if c != key]
    pick = F.max_by if last else F.min_by
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(pick(packed, F.col(order)).alias("_row"))
              .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def null_safe_differs(a, b):
    """True when two values differ, a null differing from any value and two nulls equal."""
    return ~a.eqNullSafe(b)


def mean_as_double(col, dtype: str = "decimal(30,10)"):
    """Mean of the non-null values as a double, summed exactly as decimals first.

    The exact sum makes the result independent of summation order; null when
    there are no values.
    """
    exact = col.cast(dtype)
    n = F.count(exact)
    return F.when(n > 0, F.sum(exact).cast("double") / n)
