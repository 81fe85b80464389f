import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import facts as fact_ops
from tillroll.operators.quality import GateFailed
from tillroll.plans import daily, warehouse
from tests.helpers import rows_of


def _outputs(spark, log):
    """Every output's rows, keyed by output name."""
    readers = {
        "products_clean": lambda p: spark.read.json(p),
        "kpis": lambda p: spark.read.text(p, wholetext=True),
        "report": lambda p: spark.read.text(p, wholetext=True),
        "products_clean_csv": lambda p: spark.read.text(p),
        "order_lines_csv": lambda p: spark.read.text(p),
    }
    out = {}
    for r in log.collect():
        read = readers.get(r.output, lambda p: spark.read.parquet(p))
        out[r.output] = (r.n_rows, rows_of(read(r.path)))
    return out


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("whole"))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return _outputs(spark, daily.daily_batch(spark, folder, lake=lake))


@pytest.mark.parametrize("stopped_after", ["lines", "star"])
def test_a_resumed_run_equals_an_uninterrupted_one(spark, small, scratch, uninterrupted, stopped_after):
    log = daily.restart_daily_batch(spark, small, lake=scratch, stopped_after=stopped_after)
    resumed = _outputs(spark, log)
    assert set(resumed) == set(uninterrupted)
    for name, value in uninterrupted.items():
        assert resumed[name] == value, name


def test_a_stopped_run_records_only_its_finished_steps(spark, small, scratch):
    with pytest.raises(daily.RunStopped):
        daily.daily_run(spark, small, lake=scratch, stop_after="kpis")
    run = daily.run_folder(spark, scratch, "2025-01-02 06:00:00")
    assert daily.finished_steps(spark, run) == {"land", "gate", "clean", "lines", "kpis"}
    assert not os.path.exists(os.path.join(run, "warehouse"))


def test_a_refused_snapshot_stops_the_run_at_the_gate(spark, small, scratch):
    # Made-up snapshot for the test: a product table where every title is missing.
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(small):
        if name != "products.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    products = spark.read.parquet(os.path.join(small, "products.parquet"))
    products.withColumn("title", F.lit(None).cast("string")).write.parquet(
        os.path.join(folder, "products.parquet"))
    with pytest.raises(GateFailed):
        daily.daily_run(spark, folder, lake=os.path.join(scratch, "lake"))
    run = daily.run_folder(spark, os.path.join(scratch, "lake"), "2025-01-02 06:00:00")
    assert daily.finished_steps(spark, run) == {"land"}
    # The query form logs the refusal: only the landing and the gate figures exist.
    log = {r.output: (r.step, r.n_rows)
           for r in daily.daily_batch(spark, folder, lake=os.path.join(scratch, "logged")).collect()}
    assert set(log) == set(daily.OUTPUT_STEP)
    assert log["gate"] == ("gate", 1)
    assert log["landing_counts"][1] > 0
    assert all(n is None for output, (step, n) in log.items() if step not in ("land", "gate"))
    refused = daily.daily_batch(spark, folder, lake=os.path.join(scratch, "logged"))
    assert {r.status for r in refused.collect()} == {"refused"}


def test_a_rerun_trusts_its_own_steps_only_and_the_next_day_goes_on(spark, small, scratch):
    lake = os.path.join(scratch, "lake")
    first = {r.output: r.n_rows for r in daily.daily_run(spark, small, lake=lake).collect()}
    # Changed input made up for the test: half of the carts are gone.
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(small):
        if name != "carts.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    spark.read.parquet(os.path.join(small, "carts.parquet")).where("id % 2 = 0").write.parquet(
        os.path.join(folder, "carts.parquet"))
    with pytest.raises(daily.RunStopped):
        daily.daily_run(spark, folder, lake=lake, stop_after="gate")
    resumed = daily.daily_run(spark, folder, lake=lake, resume=True)
    fresh = daily.daily_run(spark, folder, lake=os.path.join(scratch, "fresh"))
    got, want = _outputs(spark, resumed), _outputs(spark, fresh)
    assert got == want and got["order_lines"][0] < first["order_lines"]
    star = os.path.join(daily.run_folder(spark, lake, "2025-01-02 06:00:00"), "warehouse")
    after = {r.output: r.n_rows for r in daily.daily_run(
        spark, folder, lake=lake, run_ts="2025-01-03 06:00:00", previous=star).collect()}
    assert after["order_fact"] == got["order_fact"][0] + after["order_lines"] - got["order_lines"][0]
    history = spark.read.parquet(os.path.join(lake, "warehouse", "agg_category_sales"))
    assert history.select("report_date").distinct().count() == 2
    # The second day's snapshot covers all facts, though only the new ones were read for it.
    second = os.path.join(daily.run_folder(spark, lake, "2025-01-03 06:00:00"), "warehouse")
    read = warehouse.product_sums(spark, folder, second, star).inputFiles()
    assert read and all("_product_sums" in f or f"{second}/order_fact" in f for f in read)
    want = fact_ops.category_sales(warehouse.stored_facts(spark, folder, second), spark.read.parquet(os.path.join(second, "product_dim")),
                                   "2025-01-03 06:00:00")
    got = history.where("report_date = '2025-01-03'").select(want.columns)
    assert want.count() and sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
