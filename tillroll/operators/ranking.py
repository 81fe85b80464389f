"""Global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the (total) sort key, sorted within each
partition and numbered in place; the per-partition counts, a table with one
row per partition, give each partition its offset.  The numbered data is
written to the shared checkpoint folder first, as compressed Parquet, so
recomputation after an executor loss cannot change which partition a row landed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.operators.common import stored

_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the row's 1-based position in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the ranks
    to be repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = stored(df.repartitionByRange(n, *order)
                        .sortWithinPartitions(*order)
                        .withColumn("_rid", F.monotonically_increasing_id()), "numbered", "zstd")
    numbered = numbered.select(
        "*", F.shiftright("_rid", _POS_BITS).alias("_part"),
        (F.col("_rid") - F.shiftleft(F.shiftright("_rid", _POS_BITS), _POS_BITS)).alias("_pos"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                       .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (numbered.join(F.broadcast(offsets), "_part")
                    .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
                    .drop("_rid", "_part", "_pos", "_offset"))


def ntile_of_rank(rank: Column, n: Column, buckets: int) -> Column:
    """The NTILE(buckets) group of a 1-based rank among n rows.

    Groups have equal counts, the first ``n % buckets`` larger by one.
    """
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((rank - big - 1) / q) + 1).cast("int")
