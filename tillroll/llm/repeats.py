"""Stretches of text that repeat a block of words over and over.

A run of length L and period q holds each of its words once in every q words, so
at least L // q times.  Words that occur less often than that in a segment of a
text cannot lie in a run: they split the segment, which makes other words rare
in what is left, and so on until nothing changes.  Only the segments that survive
are searched, by comparing the words with those a lag further on.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import Numbers, map_blocks, raw_texts

LEAST_WORDS, LEAST_TIMES = 24, 3


def split_rare(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[np.ndarray]:
    """Positions of the segments that can hold a run, split at rare words again and again.

    ``owner`` numbers the text of each word, in ascending order.  Segments that
    no longer change leave the loop.
    """
    at = np.arange(len(words))
    segment, done = owner, []
    while len(at):
        key = segment * (int(words.max()) + 1) + words[at]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        counts = np.diff(np.append(heads, len(key)))
        often = np.empty(len(key), bool)
        often[order] = np.repeat(counts >= times, counts)
        whole = np.logical_and.reduceat(often, np.flatnonzero(np.diff(segment, prepend=-1)))[_number(segment)]
        done += _pieces(at[whole], segment[whole])
        at, segment = at[often & ~whole], segment[often & ~whole]
        # What is left between two rare words is a segment of its own.
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1 if len(at) else at
        long = np.bincount(segment)[segment] >= least if len(at) else at.astype(bool)
        at, segment = at[long], _number(segment[long])
    return [d for d in done if len(d) >= least]


def _number(segment: np.ndarray) -> np.ndarray:
    """Segments numbered from 0 on in the order they come."""
    return np.cumsum(np.diff(segment, prepend=-1) != 0) - 1 if len(segment) else segment


def _pieces(at: np.ndarray, segment: np.ndarray) -> list[np.ndarray]:
    return np.split(at, np.flatnonzero(np.diff(segment)) + 1) if len(at) else []


def lags(words: np.ndarray, times: int = LEAST_TIMES) -> np.ndarray:
    """The lags at which a run of the segment may repeat, ascending.

    In a run of period q, any stretch of q words or more comes next exactly q
    words later.  Stretches of 1, 2, 4, .. words are numbered by what they say,
    and for each size the distances to their next place are looked at.
    """
    rank, size, found = np.unique(words, return_inverse=True)[1], 1, []
    while size // 2 < len(words) // times:
        order = np.argsort(rank, kind="stable")
        gap = np.diff(order)[np.diff(rank[order]) == 0]
        found.append(np.unique(gap[(gap <= size) & (2 * gap > size)]))
        if len(rank) <= size:
            break
        rank = np.unique(rank[:-size] * (int(rank.max()) + 1) + rank[size:], return_inverse=True)[1]
        size *= 2
    found = np.concatenate([np.zeros(0, np.int64), *found])
    return found[found <= len(words) // times]


def runs(words: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """(start, length, period) of the runs of one segment, by start and period.

    A run has the smallest period it can have, at least ``least`` words and
    ``times`` periods, and no neighbouring word continues it.
    """
    found = {}
    for lag in lags(words, times).tolist():
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        length = edges[:, 1] - edges[:, 0] + lag
        good = length >= max(least, times * lag)
        for stretch in zip(edges[good, 0].tolist(), length[good].tolist()):
            # A stretch with a smaller period was found at that lag.
            found.setdefault(stretch, lag)
    return np.array(sorted((*stretch, lag) for stretch, lag in found.items()), np.int64).reshape(-1, 3)


def all_runs(texts: list[list[bytes]], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> tuple[np.ndarray, np.ndarray]:
    """(start, length, period) of the runs of all texts, given as lists of words, and the text of each run."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter(map(Numbers().__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    found, starts = [np.zeros((0, 3), np.int64)], np.cumsum(sizes) - sizes
    for at in split_rare(words, np.repeat(np.arange(len(texts)), sizes), least, times):
        found.append(runs(words[at], least, times) + [at[0], 0, 0])
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    return found - np.stack([starts[owner], 0 * owner, 0 * owner], axis=1), owner


def collapse(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by spaces, without what repeats: of each run only its first period stays."""
    if len(found):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, found[:, 0] + found[:, 2], 1)
        np.add.at(steps, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """(doc_id, runs, text) for every document row: its runs of repeated words, and the text without the repeats.

    ``runs`` lists (start, length, period) in words, by start and period; words
    stand between ASCII white space and are compared exactly.  ``text`` has one
    space between words.  Null and empty texts have no run and an empty text.
    """
    def work(block):
        texts = [t.split() for t in raw_texts(block.column(1))]
        found, owner = all_runs(texts, least, times)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        short = [collapse(t, found[a:b]).decode() for t, a, b in zip(texts, ends, ends[1:])]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c) for c in found.T], ["start", "length", "period"]))
        return pa.record_batch([block.column(0), listed, pa.array(short, pa.string())], names=["doc_id", "runs", "text"])
    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
