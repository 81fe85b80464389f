"""Numeric helpers."""

from pyspark.sql import Column, functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that comparisons treat it as missing (NaN >= x is true in Spark)."""
    return F.when(~F.isnan(col), col)
