"""Dates: the order date of a cart and the stamps of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def order_date(date_text: Column) -> Column:
    """The first ten characters of the cart's date text read as yyyy-MM-dd.

    No time-zone shift is applied; anything that is not a valid calendar day
    gives null.
    """
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def parse_run_ts(run_ts: str | dt.datetime | None) -> str:
    """Normalise a run time to naive 'yyyy-MM-dd HH:mm:ss' text (UTC, now by default)."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(run_ts, dt.datetime):
        return run_ts.strftime("%Y-%m-%d %H:%M:%S")
    return dt.datetime.fromisoformat(str(run_ts)).strftime("%Y-%m-%d %H:%M:%S")


def run_ts_col(run_ts: str) -> Column:
    """The run time as a timestamp_ntz literal; text avoids session time-zone shifts."""
    return F.lit(run_ts).cast("timestamp_ntz")


def run_stamps(run_ts: str) -> dict[str, str]:
    """Report date, generation time and the dated path segment of a run."""
    ts = dt.datetime.fromisoformat(run_ts)
    return {
        "report_date": ts.strftime("%Y-%m-%d"),
        "generated_at": ts.strftime("%Y-%m-%d %H:%M:%S"),
        "report_key": ts.strftime("%Y/%m/%d"),
    }
