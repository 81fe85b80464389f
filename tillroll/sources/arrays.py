"""Elements of JSON arrays in files of any size, each file read by many tasks.

A file is read in pieces between commas, so Spark may split it anywhere.  Which
of those commas part two elements depends on the brackets and quotes before
them.  A first pass sums these up for each split; from the sums follows the state
in which each split begins.  A second pass cuts the splits at the borders between
elements, and the few elements that reach over a split's end are put together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.json import json_array
from tillroll.operators.common import stored

ESCAPED = re.compile(rb"\\.", re.DOTALL)
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"
BLANK = " \t\n\r"
END = r"\][ \t\n\r]*,$"


@dataclass(frozen=True)
class SplitStart:
    """What stands before a split: open quote, open brackets and borders; ``last`` numbers the file's last element."""
    quoted: int
    depth: int
    borders: int
    last: int


def scan(text: bytes, quoted: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Places of the commas outside strings, brackets open there, and whether a string and how many brackets are open at the end."""
    letters = np.frombuffer(ESCAPED.sub(b"__", text), np.uint8)
    inside = (np.cumsum(letters == ord('"')) + quoted) & 1
    opens = (letters == ord("[")) | (letters == ord("{"))
    closes = (letters == ord("]")) | (letters == ord("}"))
    depth = np.cumsum((opens.astype(np.int64) - closes) * (1 - inside))
    commas = np.flatnonzero((letters == ord(",")) & (inside == 0))
    return commas, depth[commas], int(inside[-1]), int(depth[-1])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Consecutive pieces of one split, the commas between and after them restored."""
    for batch in batches:
        path, start, piece = batch.columns
        n = batch.num_rows
        if not n:
            continue
        new = pc.or_(pc.not_equal(path.slice(1), path.slice(0, n - 1)), pc.not_equal(start.slice(1), start.slice(0, n - 1)))
        cuts = [0, *(np.flatnonzero(np.asarray(new)) + 1).tolist(), n]
        pieces = piece.cast(pa.binary()).to_pylist()
        for a, b in zip(cuts, cuts[1:]):
            yield (path[a].as_py(), start[a].as_py()), b",".join(pieces[a:b]) + b","


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, start, size, quoted, at_end, depth, open, commas): each split's sums, for a start outside and inside a string."""
    found = {}
    for key, text in _runs(batches):
        # For both kinds of start: open quote, open brackets, and commas by the brackets open there.
        size, states = found.setdefault(key, [0, [[0, 0, Counter()], [1, 0, Counter()]]])
        found[key][0] = size + len(text)
        for state in states:
            _, depths, quoted, change = scan(text, state[0])
            for depth, n in zip(*np.unique(depths + state[1], return_counts=True)):
                state[2][int(depth)] += int(n)
            state[0], state[1] = quoted, state[1] + change
    rows = [(path, start, size, quoted, state[0], state[1], depth, n) for (path, start), (size, states) in found.items()
            for quoted, state in enumerate(states) for depth, n in (state[2] or {0: 0}).items()]
    names = ["path", "start", "size", "quoted", "at_end", "change", "depth", "commas"]
    types = [pa.string()] + [pa.int64()] * 7
    columns = list(zip(*rows)) or [()] * len(names)
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def split_starts(pieces: DataFrame) -> dict[tuple[str, int], SplitStart]:
    """The state at the start of each split of the files that are closed arrays; a few numbers for each split."""
    sums = defaultdict(dict)
    for row in pieces.mapInArrow(_sum_up, "path string, start long, size long, quoted long, at_end long, change long, "
                                          "depth long, commas long").collect():
        split = sums[row.path].setdefault(row.start, {}).setdefault(row.quoted, [row["size"], row.at_end, row.change, {}])
        split[3][row.depth] = row.commas
    starts = {}
    for path, splits in sums.items():
        quoted = depth = borders = size = 0
        before = {}
        for start in sorted(splits):
            before[start] = (quoted, depth, borders)
            length, at_end, change, commas = splits[start][quoted]
            borders += commas.get(1 - depth, 0)
            quoted, depth, size = at_end, depth + change, size + length
        if (quoted, depth) == (0, 0):
            starts |= {(path, start): SplitStart(*state, last=borders) for start, state in before.items()}
    return starts


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """(path, src_pos, value) for each element of the JSON arrays in the files under ``path``, in any number of tasks.

    ``value`` is the element's JSON text and ``src_pos`` its position in the array.
    A file that is anything but one strict JSON array gives no row.
    """
    files = spark.read.option("lineSep", ",").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"), "value")
    pieces = files.select("path", "start", "value")
    starts = spark.sparkContext.broadcast(split_starts(pieces))

    def cut(batches):
        """(path, src_pos, start, last, whole, value): elements, and the parts of those that reach over a split's end."""
        def rows(key, position, values, whole):
            n, state = len(values), starts.value[key]
            at = np.arange(position, position + n)
            return pa.record_batch([pa.array([key[0]] * n, pa.string()), pa.array(at), pa.array([key[1]] * n, pa.int64()),
                                    pa.array(at == state.last), pa.array(whole, pa.bool_()), pa.array(values, pa.binary())],
                                   names=["path", "src_pos", "start", "last", "whole", "value"])
        key = None
        for split, text in _runs(batches):
            if split not in starts.value:
                continue
            if split != key:
                if key and rest:
                    yield rows(key, position, [b"".join(rest)], [False])
                key, state, rest = split, starts.value[split], []
                quoted, depth, position, first = state.quoted, state.depth, state.borders, True
            commas, depths, quoted, change = scan(text, quoted)
            borders = commas[depths + depth == 1].tolist()
            depth += change
            values = [text[a:b] for a, b in zip([0, *(b + 1 for b in borders)], borders)]
            if values:
                values[0] = b"".join([*rest, values[0]])
                # The first element of a split may have begun in the split before.
                yield rows(key, position, values, [not first] + [True] * (len(values) - 1))
                position, rest, first = position + len(values), [], False
            rest.append(text[borders[-1] + 1 if borders else 0:])
        if key and b"".join(rest):
            yield rows(key, position, [b"".join(rest)], [False])
    parts = stored(pieces.mapInArrow(cut, "path string, src_pos long, start long, last boolean, whole boolean, value binary"), "array-parts")
    joined = (parts.where(~F.col("whole")).groupBy("path", "src_pos", "last")
              .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
              .select("path", "src_pos", "last", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["value"])).alias("value")))
    return _checked(parts.where("whole").select(*joined.columns).unionByName(joined), _cut_short(files))


def _cut_short(files: DataFrame) -> DataFrame:
    """Files with text that the reader drops: a comma at the very end, or a mark of the byte order at the start."""
    length = F.sum(F.octet_length("value") + 1)
    return (files.where(~F.col("path").rlike(COMPRESSED)).groupBy("path").agg(F.first("size").alias("size"), length.alias("length"))
            .where(F.col("length") != F.col("size") + 1).select("path"))


def _checked(elements: DataFrame, refused: DataFrame) -> DataFrame:
    """The elements without the array's own brackets, of files in which each is valid JSON."""
    text = F.btrim(F.col("value").cast("string"), F.lit(BLANK))
    # The reader puts a comma after the file's last piece too.
    closed = F.when(~F.col("last"), F.col("text")).when(F.col("text").rlike(END), F.regexp_replace("text", END, ""))
    opened = F.when(F.col("src_pos") > 0, F.col("text")).when(F.col("text").startswith("["), F.expr("substring(text, 2)"))
    bare = (elements.withColumn("text", text).withColumn("text", closed).withColumn("text", opened)
            .select("path", "src_pos", F.btrim("text", F.lit(BLANK)).alias("value"),
                    ((F.col("src_pos") == 0) & F.col("last")).alias("only")))
    valid = F.coalesce(F.size(json_array(F.concat(F.lit("["), "value", F.lit("]")))) == F.when(
        F.col("only") & (F.col("value") == ""), 0).otherwise(1), F.lit(False))
    bare = stored(bare.withColumn("valid", valid), "array-elements")
    refused = refused.unionByName(bare.where(~F.col("valid")).select("path")).distinct()
    return bare.where("value != ''").join(refused, "path", "left_anti").select("path", "src_pos", "value")
