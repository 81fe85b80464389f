"""Data-quality checks: the product gate, null profiles, key checks and duplicates.

Every check is one aggregation (or an anti-join) over the table; none
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tillroll.operators.common import absent_keys

GATE_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating"]


def _missing(df: DataFrame, name: str) -> Column:
    """A cell is missing when null, or NaN in a floating-point column.

    A struct or array counts only when the whole value is null.
    """
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def products_gate(products: DataFrame, ratio: float = 0.1,
                  columns: list[str] | None = None) -> DataFrame:
    """One row deciding whether the product snapshot may enter the run.

    It must be non-empty and hold fewer missing cells than ``ratio`` times its
    rows (strictly).  Only the listed columns the source actually has are
    counted, so a declared but absent column does not add a null per row.
    """
    cols = [c for c in (columns or GATE_COLUMNS) if c in products.columns]
    cells = [F.count_if(_missing(products, c)) for c in cols]
    null_cells = reduce(lambda a, b: a + b, cells) if cells else F.lit(0)
    counted = products.agg(F.count(F.lit(1)).alias("n_rows"),
                           null_cells.cast("bigint").alias("null_cells"))
    return counted.select(
        "n_rows", "null_cells",
        (F.col("n_rows") > 0).alias("non_empty"),
        (F.col("null_cells") < F.col("n_rows") * F.lit(ratio)).alias("within_budget"),
    ).withColumn("passed", F.col("non_empty") & F.col("within_budget"))


class GateFailed(RuntimeError):
    """Raised when a gate or key check refuses the run's input."""


def enforce_gate(gate: DataFrame) -> dict:
    """Raise ``GateFailed`` unless the one-row gate passed; returns its figures."""
    row = gate.first().asDict()
    if not row["passed"]:
        raise GateFailed(f"product snapshot refused: {row}")
    return row


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per top-level column of each table, one aggregation per table."""
    parts = []
    for table_name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_n_rows"),
                        *[F.count_if(_missing(df, c)).alias(f"_n_{i}") for i, c in enumerate(df.columns)])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("n_null"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(table_name).alias("table_name"), F.col("_n_rows").alias("n_rows"),
                                   F.explode(cells).alias("c"))
                           .select("table_name", "c.column_name", "n_rows", "c.n_null"))
    profile = reduce(DataFrame.unionByName, parts)
    return profile.withColumn(
        "null_share", F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")))


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by more than one row (exact copies count)."""
    counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
                   .select(F.lit(table_name).alias("table_name"),
                           F.col("key_value").cast("bigint").alias("key_value"), "n_rows"))


def primary_key_violations(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``key_violations`` over several (table name, table, key) triples."""
    return reduce(DataFrame.unionByName,
                  [key_violations(df, key, name) for name, df, key in checks])


def foreign_key_violations(fact: DataFrame, references: list[tuple[str, DataFrame, str]],
                           fact_key: str = "order_id") -> DataFrame:
    """Fact rows whose non-null reference is missing from its dimension.

    One row per (fact key, column).  The facts' distinct references are checked
    first; the facts then meet only the missing ones, and a fact row yields one
    output row per missing reference.
    """
    columns = [column for column, _, _ in references]
    flagged = fact.select(fact_key, *columns)
    for column, dim, dim_key in references:
        flagged = flagged.join(absent_keys(fact, column, dim, dim_key), column, "left")
    missing = [F.when(F.col(f"_no_{c}"), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")))
               for c in columns]
    any_missing = reduce(lambda a, b: a | b, [F.col(f"_no_{c}").isNotNull() for c in columns])
    found = flagged.where(any_missing).select(
        fact_key, F.explode(F.filter(F.array(*missing), lambda v: v.isNotNull())).alias("_v"))
    return found.select(fact_key, "_v.column_name", "_v.value")


def duplicate_records(df: DataFrame, table_name: str, key: str = "id",
                      order: str = "src_pos") -> DataFrame:
    """Ids listed more than once, with how many distinct versions they have.

    Versions compare every column but ``order``; nulls equal nulls and NaN
    equals NaN.  Rows are first reduced per (id, content), which folds exact
    copies map-side, then per id.
    """
    content = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in (key, order)])
    versions = df.groupBy(F.col(key).alias("id"), content.alias("_content")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_src_pos"), F.max("_last").alias("last_src_pos"))
    return (per_id.where(F.col("n_rows") > 1)
                  .select(F.lit(table_name).alias("table_name"), "id", "n_rows", "n_versions",
                          "first_src_pos", "last_src_pos"))


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows at each named stage, one aggregation per stage."""
    return reduce(DataFrame.unionByName,
                  [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
                   for name, df in stages.items()])
