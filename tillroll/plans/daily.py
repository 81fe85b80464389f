"""The daily run as one Spark application, restartable step by step.

Steps run in this order: land payloads, gate the product snapshot,
clean the catalogue, price the carts, KPIs, curated products, the star-schema
load, the category snapshot and the dated report.  Every step writes its
outputs to fixed paths under the run's folder (``<lake>/runs/<run date>``),
replacing what an earlier attempt may have left, and then records a marker
row under ``_steps``.  Markers belong to an attempt: a fresh run starts a new
one, and a resumed run skips only the steps that the latest attempt finished and
reads their outputs back from the files, so stopping after any step and resuming
gives the outputs of one uninterrupted run.  Nothing is read from a path it
also writes: new warehouse versions go under the run's folder, and the next
day's run takes that folder as ``previous``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.dates import parse_run_ts, run_stamps, run_ts_col
from tillroll.operators import facts as fact_ops
from tillroll.operators import metrics, orders, products as prod
from tillroll.operators.quality import GateFailed, enforce_gate, products_gate
from tillroll.plans import DEFAULT_RUN_TS
from tillroll.plans import warehouse as wh
from tillroll.plans.payloads import land_payloads
from tillroll.schemas import CATEGORY_SALES, CLEAN_PRODUCTS
from tillroll.session import lake_dir
from tillroll.sinks.files import CSV_OPTIONS
from tillroll.sinks import write_csv, write_document, write_json_records, write_parquet
from tillroll.sources import read_table

STEPS = ["land", "gate", "clean", "lines", "kpis", "curated", "star", "category_snapshot", "report"]


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a given step."""


def run_folder(spark: SparkSession, lake: str | None, run_ts: str) -> str:
    return os.path.join(lake_dir(spark, lake), "runs", run_stamps(run_ts)["report_date"])


MARKER = "attempt int, step string, finished_at timestamp_ntz"


def _markers(spark: SparkSession, run: str) -> list:
    try:
        return spark.read.schema(MARKER).parquet(os.path.join(run, "_steps")).collect()
    except AnalysisException:
        return []


def latest_attempt(spark: SparkSession, run: str) -> int:
    """Number of the run's latest attempt; 0 when there was none."""
    return max((m.attempt for m in _markers(spark, run)), default=0)


def finished_steps(spark: SparkSession, run: str) -> set[str]:
    """Steps that the run's latest attempt finished."""
    markers = _markers(spark, run)
    latest = max((m.attempt for m in markers), default=0)
    return {m.step for m in markers if m.attempt == latest and m.step}


def _mark(spark: SparkSession, run: str, attempt: int, step: str | None, run_ts: str) -> None:
    """Record a finished step, or with no step that the attempt began."""
    (spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(step).cast("string").alias("step"),
                           run_ts_col(run_ts).alias("finished_at"))
          .write.mode("append").parquet(os.path.join(run, "_steps")))


# The step that writes each output of the run.
OUTPUT_STEP = {
    "landing_counts": "land", "gate": "gate", "products_clean": "clean",
    "products_clean_csv": "clean", "order_lines": "lines", "order_lines_csv": "lines",
    "kpis": "kpis", "products_curated": "curated", "product_dim": "star", "user_dim": "star",
    "order_fact": "star", "agg_category_sales": "category_snapshot", "report": "report",
}


def daily_run(spark: SparkSession, folder: str, lake: str | None = None,
              run_ts: str = DEFAULT_RUN_TS, resume: bool = False,
              stop_after: str | None = None, on_refusal: str = "raise",
              previous: str | None = None) -> DataFrame:
    """Run (or, with ``resume``, continue) the daily dataflow; returns the run log.

    The log has one row per output: step, output name, path, row count and the
    run's status, ``complete`` or ``refused``.  ``previous`` is the warehouse
    folder of an earlier run to continue from; without it the run starts from
    the warehouse tables in ``folder``.
    ``stop_after`` ends the run with ``RunStopped`` once that step is done,
    which is how an interrupted run is reproduced.  When the product gate
    refuses the snapshot no later step runs: ``on_refusal="raise"`` lets
    ``GateFailed`` through (the run fails, as a scheduler expects), ``"log"``
    returns the log, in which outputs of steps that did not run have no count.
    """
    run_ts = parse_run_ts(run_ts)
    lake = lake_dir(spark, lake)
    run = run_folder(spark, lake, run_ts)
    attempt = latest_attempt(spark, run)
    done = finished_steps(spark, run) if resume else set()
    if not resume or not attempt:
        attempt += 1
        _mark(spark, run, attempt, None, run_ts)
    paths = {
        "landing_counts": os.path.join(run, "landing_counts"),
        "gate": os.path.join(run, "gate"),
        "products_clean": os.path.join(run, "processed", "products_clean", "json"),
        "products_clean_csv": os.path.join(run, "processed", "products_clean", "csv"),
        "order_lines": os.path.join(run, "processed", "order_lines"),
        "order_lines_csv": os.path.join(run, "processed", "order_lines_csv"),
        "kpis": os.path.join(run, "processed", "kpis", "kpis.json"),
        "products_curated": os.path.join(run, "processed", "products"),
        "star": os.path.join(run, "warehouse"),
        "agg_category_sales": wh.category_history(spark, lake),
        "report": os.path.join(lake, "reports", run_stamps(run_ts)["report_key"], "daily_report.json"),
    }
    products = read_table(spark, folder, "products")
    carts = read_table(spark, folder, "carts")

    def step(name: str, body: Callable[[], None]) -> None:
        if name not in done:
            body()
            _mark(spark, run, attempt, name, run_ts)
        if stop_after == name:
            raise RunStopped(name)

    def land():
        write_parquet(land_payloads(read_table(spark, folder, "api_payloads"),
                                    os.path.join(lake, "raw"),
                                    os.path.join(lake, "quarantine", "payloads")),
                      paths["landing_counts"])

    def gate():
        figures = write_parquet(products_gate(products), paths["gate"])
        enforce_gate(figures)

    def clean():
        written = write_json_records(prod.enrich_products(products), paths["products_clean"])
        write_csv(written, paths["products_clean_csv"])

    def clean_rows() -> DataFrame:
        return spark.read.schema(CLEAN_PRODUCTS).json(paths["products_clean"])

    def lines():
        written = write_parquet(orders.order_lines(carts, products), paths["order_lines"])
        write_csv(written, paths["order_lines_csv"])

    def line_rows() -> DataFrame:
        return spark.read.parquet(paths["order_lines"])

    def kpis():
        write_document(metrics.kpis(line_rows()), paths["kpis"])

    def curated():
        write_parquet(prod.curate_clean_products(clean_rows()), paths["products_curated"])

    def star():
        wh.load_star_schema(spark, folder, run_ts=run_ts, out=paths["star"],
                            lines=line_rows(), clean=clean_rows(), warehouse_dir=previous)

    def category_snapshot():
        # The sums are kept, so that the next day's run reads its own facts only.
        sums = write_parquet(wh.product_sums(spark, folder, paths["star"], previous), os.path.join(paths["star"], wh.PRODUCT_SUMS))
        dim = spark.read.parquet(os.path.join(paths["star"], "product_dim"))
        snap = fact_ops.category_totals(sums, dim, run_ts)
        wh.append_category_snapshot(snap, paths["agg_category_sales"], run_ts, mode="idempotent")

    def report():
        write_document(metrics.daily_report(line_rows(), clean_rows(), run_ts), paths["report"])

    written, status = set(), "complete"
    try:
        for name, body in zip(STEPS, [land, gate, clean, lines, kpis, curated, star,
                                      category_snapshot, report]):
            step(name, body)
            written.add(name)
    except GateFailed:
        if on_refusal != "log":
            raise
        written.add("gate")      # the refused figures were written before the check
        status = "refused"
    return run_log(spark, paths, run_ts, written, status)


def run_log(spark: SparkSession, paths: dict[str, str], run_ts: str, written: set[str] | None = None,
            status: str = "complete") -> DataFrame:
    """Row counts of every output of the run, read back from the written files.

    Outputs of steps not in ``written`` (all steps by default) are listed
    with a null count.  Of the category history only the run's own date counts.
    """
    readers = {
        "landing_counts": lambda p: spark.read.parquet(p),
        "gate": lambda p: spark.read.parquet(p),
        "products_clean": lambda p: spark.read.schema(CLEAN_PRODUCTS).json(p),
        "products_clean_csv": lambda p: spark.read.options(**CSV_OPTIONS).csv(p),
        "order_lines": lambda p: spark.read.parquet(p),
        "order_lines_csv": lambda p: spark.read.options(**CSV_OPTIONS).csv(p),
        "kpis": lambda p: spark.read.text(p, wholetext=True),
        "products_curated": lambda p: spark.read.parquet(p),
        "agg_category_sales": lambda p: spark.read.schema(CATEGORY_SALES).parquet(p).where(
            F.col("report_date") == F.to_date(run_ts_col(run_ts))),
        "report": lambda p: spark.read.text(p, wholetext=True),
    }
    for table in ("product_dim", "user_dim", "order_fact"):
        readers[table] = lambda p: spark.read.parquet(p)
        paths = dict(paths, **{table: os.path.join(paths["star"], table)})
    written = set(STEPS) if written is None else written

    def count(name: str) -> DataFrame:
        if OUTPUT_STEP[name] in written:
            rows = readers[name](paths[name]).agg(F.count(F.lit(1)).alias("n_rows"))
        else:
            rows = spark.range(1).select(F.lit(None).cast("bigint").alias("n_rows"))
        return rows.select(F.lit(OUTPUT_STEP[name]).alias("step"), F.lit(name).alias("output"),
                           F.lit(paths[name]).alias("path"), "n_rows", F.lit(status).alias("status"))

    counted = [count(name) for name in readers]
    log = counted[0]
    for part in counted[1:]:
        log = log.unionByName(part)
    return log


def daily_batch(spark: SparkSession, folder: str, lake: str | None = None,
                run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The whole daily dataflow from raw snapshots to landed files, warehouse and report.

    A refused product snapshot ends the run after the gate; the log shows it.
    """
    return daily_run(spark, folder, lake, run_ts, on_refusal="log")


def restart_daily_batch(spark: SparkSession, folder: str, lake: str | None = None,
                        run_ts: str = DEFAULT_RUN_TS, stopped_after: str = "star") -> DataFrame:
    """Resume a daily run that stopped after ``stopped_after``.

    The interrupted attempt is reproduced first (it stops after the given
    step), then the run resumes: finished steps are skipped and their outputs
    reused, the rest run, and the log equals that of one uninterrupted run.
    """
    try:
        daily_run(spark, folder, lake, run_ts, stop_after=stopped_after, on_refusal="log")
    except RunStopped:
        pass
    return daily_run(spark, folder, lake, run_ts, resume=True, on_refusal="log")
