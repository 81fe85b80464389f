"""Shared steps of the text operators: block-wise Arrow batches, flat gathers, remembered words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def sized_blocks(batches: Iterator[pa.RecordBatch], column: int = -1,
                 limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of record batches holding about ``limit`` bytes of text, one row at least.

    The memory of a task then follows the longest text, not the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as an empty text."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def map_blocks(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work`` to sized blocks; the last column of ``frame`` must be the text."""
    def run(batches):
        for block in sized_blocks(batches, limit=limit):
            yield work(block)
    return frame.mapInArrow(run, schema)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each span, one span after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)


def bucket(column, buckets: int):
    """crc32 of an id's decimal text, modulo ``buckets``; null ids fall in no bucket."""
    return F.crc32(column.cast("string").cast("binary")) % buckets


class Numbers(dict):
    """Numbers words as they are first looked up, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word) -> int:
        self.fresh.append(word)
        number = self[word] = len(self)
        return number


class WordIds:
    """Token ids of whole texts, put together from the ids of their words.

    Each different word is encoded once while a worker remembers it; past
    ``most`` words the memory is cleared, so that it stays bounded.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 1_500_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __call__(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one flat array, and how many each text has; a text is a list of words."""
        if len(self.numbers) > self.most:
            self.forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.numbers.fresh:
            ids, sizes = self.encode(self.numbers.fresh)
            self.numbers.fresh = []
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes.astype(np.int32)), np.append(self.ids, ids.astype(np.int32))
        sizes = self.sizes[number].astype(np.int64)
        total, ends = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(counts)
        return self.ids[spans(self.starts[number], sizes)], total[ends] - total[ends - counts]
