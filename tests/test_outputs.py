"""How much the jobs write: text outputs are compressed, numbered rows are stored by column."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.operators.ranking import global_rank
from tillroll.sinks import write_csv, write_json_records, write_parquet


def suffixes(folder: str) -> set[str]:
    return {name.split(".", 1)[1] for name in os.listdir(folder) if name.startswith("part-")}


def test_json_records_are_compressed_and_read_back(spark, scratch):
    rows = spark.range(50).select("id", F.when(F.col("id") % 2 == 0, "é\n\"x").alias("text"))
    written = write_json_records(rows, os.path.join(scratch, "json"))
    assert suffixes(os.path.join(scratch, "json")) == {"json.gz"}
    assert set(written.collect()) == set(rows.collect())


def test_csv_is_compressed_and_read_back(spark, scratch):
    rows = spark.range(50).select("id", F.when(F.col("id") % 2 == 0, "é\n\"x").otherwise("").alias("text"))
    written = write_csv(rows, os.path.join(scratch, "csv"))
    assert suffixes(os.path.join(scratch, "csv")) == {"csv.gz"}
    assert set(written.collect()) == set(rows.collect())


def test_numbered_rows_are_stored_by_column(spark):
    ranked = global_rank(spark.range(100).withColumn("id", 100 - F.col("id")), [F.col("id")])
    assert ranked.inputFiles() and all(name.endswith(".parquet") for name in ranked.inputFiles())
    assert all(r["id"] == r["rank"] for r in ranked.collect())


def test_tables_are_written_with_strong_compression(spark, scratch):
    rows = spark.range(50)
    written = write_parquet(rows, os.path.join(scratch, "table"))
    assert suffixes(os.path.join(scratch, "table")) == {"zstd.parquet"}
    assert all("zstd" in name for name in global_rank(rows, [F.col("id")]).inputFiles())
    assert set(written.collect()) == set(rows.collect())
