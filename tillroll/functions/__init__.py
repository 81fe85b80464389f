"""Column expressions shared by the operators."""

from tillroll.functions.dates import order_date, parse_run_ts, run_stamps
from tillroll.functions.labels import (
    discount_suggestion, high_rated, price_bucket, stock_status, stock_units,
)
from tillroll.functions.money import exact_decimal, mean_half_up, round_money
from tillroll.functions.numbers import nan_to_null
from tillroll.functions.text import clean_title

__all__ = [
    "clean_title", "discount_suggestion", "exact_decimal", "high_rated", "mean_half_up",
    "nan_to_null", "order_date", "parse_run_ts", "price_bucket", "round_money", "run_stamps",
    "stock_status", "stock_units",
]
