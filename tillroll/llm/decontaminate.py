"""Benchmark passages in documents, found by shared character q-grams and checked by alignment.

A passage may start and end anywhere in an item.  With ``SHORTEST`` letters or more
and one edit for each ``PER_EDIT`` letters, every passage holds one of 30 letters with
at most one edit or of 40 with at most two.  Each edit spoils ``Q`` q-grams at most, so
text and item share at least ``SHARED`` q-grams there, on diagonals no more than
``MOST_EDITS`` apart.  Shared q-grams are therefore counted in overlapping bands of
diagonals, and only regions that reach this number are aligned, within the band.

Passages under ``TELLING`` letters that are not the whole item are common phrases and
are not reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_blocks, raw_texts, sized_blocks, spans

Q = 10
SHORTEST, PER_EDIT, MOST_EDITS = 30, 20, 2
SHARED = 30 - Q + 1 - Q             # as many as in 40 letters with two edits
REGION = 40 + MOST_EDITS - Q        # they start within so many letters of the first
TELLING = 40
BENCHMARK_BLOCK = 1 << 20
TASK_RUNS = 1 << 16
# A-Z to a-z; every other ASCII character that is no letter or digit to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
END, ITEM_END = 0, 1      # no folded text holds either
WINDOW = 32


def fold(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, case and punctuation folded, each followed by a zero; and where each starts."""
    joined = np.frombuffer(b"\0".join(t.translate(FOLD) for t in texts) + b"\0", np.uint8)
    blank = joined == 32
    near_end = np.concatenate([[True], (joined[:-1] == 32) | (joined[:-1] == END)])
    # A space goes if a space, a start or an end stands next to it.
    kept = joined[~(blank & near_end)]
    kept = kept[~((kept == 32) & (np.append(kept[1:], END) == END))]
    return kept, np.concatenate([[0], np.flatnonzero(kept == END)[:-1] + 1])


def gram_codes(folded: np.ndarray) -> np.ndarray:
    """A 64-bit code of the q-gram at each position."""
    size = len(folded) - Q + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    words = np.ndarray((size + Q - 8,), "<u8", np.ascontiguousarray(folded), 0, (1,))
    return words[:size] * np.uint64(0x9E3779B97F4A7C15) + words[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Passages:
    """Folded benchmark items and their q-grams, sorted by code."""
    letters: np.ndarray     # all items, each between two item ends
    starts: np.ndarray      # where each item starts
    codes: np.ndarray       # distinct q-gram codes
    first: np.ndarray       # where the postings of a code start
    count: np.ndarray
    position: np.ndarray    # posting: place in ``letters``

    @cached_property
    def bits(self) -> int:
        return max(16, min(24, len(self.codes).bit_length() + 4))

    @cached_property
    def table(self) -> np.ndarray:
        """Which leading bits of a code occur at all; built where it is used."""
        seen = np.zeros(1 << self.bits, bool)
        seen[self.codes >> np.uint64(64 - self.bits)] = True
        return seen


def _framed(folded: np.ndarray, end: int) -> np.ndarray:
    """The letters with room on both sides for a window that reaches past them."""
    room = np.full(WINDOW, end, np.uint8)
    return np.concatenate([room, np.where(folded == END, np.uint8(end), folded), room])


def index_passages(texts: list[bytes]) -> Passages:
    """Fold benchmark texts and index their q-grams."""
    folded, starts = fold(texts)
    codes = gram_codes(folded)
    # A q-gram lies in one item when no end follows within its letters.
    ends = np.cumsum(folded == END)
    inside = np.flatnonzero(ends[Q - 1:] == (ends - (folded == END))[:len(codes)])
    order = inside[np.argsort(codes[inside], kind="stable")]
    distinct, first, count = np.unique(codes[order], return_index=True, return_counts=True)
    return Passages(_framed(folded, ITEM_END), starts + WINDOW, distinct, first, count, order + WINDOW)


def equal_letters(text: np.ndarray, item: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many letters are equal from ``text[i]`` and ``item[j]`` on."""
    length, going = np.zeros(len(i), np.int64), np.arange(len(i))
    window = np.arange(WINDOW)
    while len(going):
        a, b = (i[going] + length[going])[:, None], (j[going] + length[going])[:, None]
        differ = text[a + window] != item[b + window]
        more = np.where(differ.any(axis=1), differ.argmax(axis=1), WINDOW)
        length[going] += more
        going = going[more == WINDOW]
    return length


def reach(text: np.ndarray, item: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Most letters of the item from ``item[j]`` on that the text from ``text[i]`` on holds with 1, 2, .. edits.

    The letters at ``i`` and ``j`` differ.  For each number of edits only the
    furthest place on each diagonal matters.
    """
    before = {0: np.zeros(len(i), np.int64)}
    best = [before[0]]
    for edit in range(1, MOST_EDITS + 1):
        now = {}
        for shift in range(-edit, edit + 1):
            # Letters of the item used up; the text has used ``shift`` more.
            place = np.full(len(i), -1)
            for last, of_text, of_item in ((shift, 1, 1), (shift - 1, 1, 0), (shift + 1, 0, 1)):
                if last in before:
                    at = before[last]
                    able = ((at >= 0) & ((of_text == 0) | (text[i + at + last] != END))
                            & ((of_item == 0) | (item[j + at] != ITEM_END)))
                    place = np.maximum(place, np.where(able, at + of_item, -1))
            able = np.flatnonzero(place >= 0)
            place[able] += equal_letters(text, item, (i + place + shift)[able], (j + place)[able])
            now[shift] = place
        before = now
        best.append(np.maximum(best[-1], np.max(list(now.values()), axis=0)))
    return np.stack(best)


def dense(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which shared q-grams (places in text and item) lie among ``SHARED`` within a region of one band of diagonals."""
    kept, width = np.zeros(len(i), bool), 2 * MOST_EDITS
    for shift in (0, MOST_EDITS):
        band = (i - j + shift) // width
        order = np.lexsort((i, band))
        # Of a text's place only one q-gram of the band counts, wherever it occurs in the item.
        new = np.diff(band[order], prepend=np.iinfo(np.int64).min) != 0
        place = np.flatnonzero(new | (np.diff(i[order], prepend=-1) != 0))
        b, at = band[order][place], i[order][place]
        if len(at) < SHARED:
            continue
        last = SHARED - 1
        full = np.flatnonzero((b[last:] == b[:len(b) - last]) & (at[last:] - at[:len(at) - last] <= REGION))
        # Each full region keeps all its places.
        change = np.bincount(full, minlength=len(at) + 1) - np.bincount(full + SHARED, minlength=len(at) + 1)
        inside = np.cumsum(change)[:len(at)] > 0
        kept[order] |= np.repeat(inside, np.diff(np.append(place, len(order))))
    return kept


def find(texts: list[bytes], known: Passages) -> tuple[np.ndarray, ...]:
    """(text number, item number, edits, start, length) of the passages found, whole texts searched.

    Start and length are those of the passage in ``known.letters``.  Of the
    passages around one exact run the longest is given, where an edit must add
    ``PER_EDIT`` letters to be worth it.
    """
    folded, starts = fold(texts)
    codes = gram_codes(folded)
    hits = np.flatnonzero(known.table[codes >> np.uint64(64 - known.bits)])
    found = [(np.zeros(0, np.int64),) * 5]
    if not len(hits) or not len(known.codes):
        return found[0]
    codes = codes[hits]
    at = np.minimum(np.searchsorted(known.codes, codes), len(known.codes) - 1)
    real = known.codes[at] == codes
    hits, at = hits[real] + WINDOW, at[real]
    text, item = _framed(folded, END), known.letters
    parts = np.cumsum(known.count[at]) // TASK_RUNS
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(hits)]
    for begin, end in zip(cuts, cuts[1:]):
        if begin == end:
            continue
        # With the neighbours on both sides, so that a region may lie across a cut.
        near = slice(np.searchsorted(hits, hits[begin] - REGION), np.searchsorted(hits, hits[end - 1] + REGION, side="right"))
        hit, code = hits[near], at[near]
        i = np.repeat(hit, known.count[code])
        j = known.position[spans(known.first[code], known.count[code])]
        heads = dense(i, j) & (text[i - 1] != item[j - 1]) & (i >= hits[begin]) & (i <= hits[end - 1])
        i, j = i[heads], j[heads]
        run = equal_letters(text, item, i, j)
        long = run >= Q
        i, j, run = i[long], j[long], run[long]
        after = reach(text, item, i + run, j + run)
        ahead = reach(text[::-1], item[::-1], len(text) - i, len(item) - j)
        worth, edits, start, length = np.full(len(i), -1), *np.zeros((3, len(i)), np.int64)
        for left in range(MOST_EDITS + 1):
            for right in range(MOST_EDITS + 1 - left):
                total = ahead[left] + run + after[right]
                value = np.where(total >= SHORTEST, total - PER_EDIT * (left + right), -1)
                better = value > worth
                worth[better], edits[better] = value[better], left + right
                start[better], length[better] = (j - ahead[left])[better], total[better]
        good = worth >= 0
        found.append((np.searchsorted(starts + WINDOW, i[good], side="right") - 1,
                      np.searchsorted(known.starts, j[good], side="right") - 1, edits[good], start[good], length[good]))
    return tuple(map(np.concatenate, zip(*found)))


def telling(known: Passages, item: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which passages are long enough to come from the item itself."""
    whole = np.diff(np.append(known.starts, len(known.letters) - WINDOW)) - 1
    return length >= np.minimum(TELLING, whole[item])


def benchmark_blocks(benchmark: DataFrame):
    """The benchmark in blocks of a few MB, each as (ids, index), whatever its size."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BENCHMARK_BLOCK + 1)
    for k in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")])
        yield part["item_id"].to_pylist(), index_passages(raw_texts(part["text"].combine_chunks()))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document row and benchmark item it holds a passage of.

    ``passage`` is the folded text of the item's longest passage found, ``edits``
    counts its edits, and ``passages`` how many different passages of the item were
    found.  Clean, empty and null texts give no row.
    """
    found = None
    for ids, known in benchmark_blocks(benchmark):
        first_text = np.fromiter(map({i: n for n, i in reversed(list(enumerate(ids)))}.get, ids), np.int64, len(ids))

        def work(block, ids=ids, known=known, first_text=first_text):
            text, item, cost, start, length = find(raw_texts(block.column(1)), known)
            good = telling(known, item, length)
            # An item id with several texts is one item.
            text, item, cost, start, length = text[good], first_text[item[good]], cost[good], start[good], length[good]
            order = np.lexsort((start, cost, PER_EDIT * cost - length, item, text))
            text, item, cost, start, length = (x[order] for x in (text, item, cost, start, length))
            heads = np.flatnonzero(np.diff(text * (len(ids) + 1) + item, prepend=-1))
            several = [len(np.unique(p)) for p in np.split(start, heads[1:])] if len(heads) else []
            best = [known.letters[a:a + n].tobytes().decode("utf-8", "ignore") for a, n in zip(start[heads], length[heads])]
            return pa.record_batch([block.column(0).take(pa.array(text[heads])),
                                    pa.array([ids[i] for i in item[heads]], pa.int64()), pa.array(cost[heads]),
                                    pa.array(several, pa.int64()), pa.array(best, pa.string())],
                                   names=["doc_id", "item_id", "edits", "passages", "passage"])
        part = map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), work,
                          "doc_id long, item_id long, edits long, passages long, passage string")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The document rows that hold no benchmark passage, all columns unchanged."""
    at = docs.columns.index("text")
    for _, known in benchmark_blocks(benchmark):
        def run(batches, known=known):
            for block in sized_blocks(batches, at):
                clean = np.ones(block.num_rows, bool)
                text, item, _, _, length = find(raw_texts(block.column(at)), known)
                clean[text[telling(known, item, length)]] = False
                yield block.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
