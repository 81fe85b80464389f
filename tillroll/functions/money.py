"""Exact money arithmetic.

Amounts are carried as decimals and rounded half up once, at the end, so the
result does not depend on summation order or partitioning.
"""

from pyspark.sql import Column, functions as F

LINE_MONEY = "decimal(18,6)"


def exact_decimal(price: Column, dtype: str = LINE_MONEY) -> Column:
    """The decimal value of a double price; NaN and infinities give null."""
    finite = ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
    return F.when(finite, price.cast(dtype))


def round_money(value: Column, dtype: str, scale: int = 2) -> Column:
    """Round half up to ``scale`` places and cast to ``dtype``."""
    return F.round(value, scale).cast(dtype)


def mean_half_up(total: Column, count: Column, dtype: str, scale: int = 2) -> Column:
    """``total / count`` rounded half up once; null when count is zero.

    ``avg`` on decimals rounds to four extra places first, which can move a
    tie; the division here keeps at least sixteen places before the final rounding.
    """
    quotient = total.cast("decimal(28,6)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(quotient, scale).cast(dtype))
