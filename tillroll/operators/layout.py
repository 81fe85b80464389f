"""Row orders that let look-ups skip files and row groups by their stored minima and maxima."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, functions as F

BITS = 10


def _as_number(df: DataFrame, name: str) -> Column:
    """A key as a double, for ranges only; nulls come before all values."""
    value = F.unix_date(name) if df.schema[name].dataType.typeName() == "date" else F.col(name)
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def interleaved_bits(keys: list[Column], bits: int = BITS) -> Column:
    """One number from the bits of several small numbers in turn, the highest bits first."""
    places = [F.shiftleft(F.shiftright(key.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * len(keys) + i)
              for bit in range(bits) for i, key in enumerate(keys)]
    return reduce(Column.bitwiseOR, places)


def clustered(df: DataFrame, keys: list[str], files: int) -> DataFrame:
    """The same rows in ``files`` partitions, each holding a narrow range of every key.

    Sorting by one key after another serves only the first.  Here each key is
    replaced by its rank among up to 1,024 quantile ranges, stretched to ten bits
    where a key has fewer values, and rows are ordered by the interleaved bits.
    Rows of one crowded cell are told apart by all their keys and a hash of the
    row, so that one hot combination spreads over several partitions.
    """
    numbers = {f"_number_{i}": _as_number(df, k) for i, k in enumerate(keys)}
    ranks = [f"_rank_{i}" for i in range(len(keys))]
    row = F.xxhash64(*df.columns)
    wide = df.withColumns(numbers | {"_row": row})
    finite = wide.select(*[F.when(F.col(n) > float("-inf"), F.col(n)).alias(n) for n in numbers])
    steps = 1 << BITS
    cuts = finite.approxQuantile(list(numbers), [i / steps for i in range(1, steps)], 0.5 / steps)
    splits = [[float("-inf"), *(sorted(set(c)) or [0.0]), float("inf")] for c in cuts]
    ranked = Bucketizer(splitsArray=splits, inputCols=list(numbers), outputCols=ranks).transform(wide)
    order = ["_cell", *numbers, "_row"]
    stretched = [F.floor(F.col(r) * steps / (len(s) - 1)) for r, s in zip(ranks, splits)]
    return (ranked.withColumn("_cell", interleaved_bits(stretched))
                  .repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns))
