"""Byte-level BPE in numpy: the words of a block are merged together, round by round.

Vocabulary, merges and special tokens come from a public tokenizer file in the
JSON format of the ``tokenizers`` library; ids and decoded texts equal that
library's.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WordIds, map_blocks, spans

# How byte-level BPE files split a text into words: contractions, then letters,
# digits or other marks with one leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

LONG = 1_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Spelling:
    """A string of bytes for each number, laid end to end, to write out many numbers at once."""

    def __init__(self, parts: list[bytes]):
        self.letters = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def write(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined strings of ``numbers``, and where the string of each ends."""
        sizes = self.sizes[numbers]
        return self.letters[spans(self.starts[numbers], sizes)].tobytes(), np.cumsum(sizes)


class Codec:
    """Encoder and decoder built from a tokenizer's JSON text."""

    def __init__(self, source: str):
        file = json.loads(source)
        vocabulary, letters = file["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.size = max([*vocabulary.values(), *(t["id"] for t in file["added_tokens"])]) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.arange(len(keys))[order]
        self.place_of = np.argsort(order)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        parts = [b""] * self.size
        for token, number in vocabulary.items():
            parts[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token in file["added_tokens"]:
            parts[token["id"]] = token["content"].encode()
        self.pieces = Spelling(parts)
        self.decimals = Spelling([b"%d," % n for n in range(self.size)])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                            + ")") if self.special else None)
        self.known = WordIds(self.encode_words, most=400_000)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and how many each word has.

        Every round merges, in each word, all places of its lowest-ranked pair.
        Words without a known pair are done and leave the array.  A word of over
        ``LONG`` bytes needs many rounds of its own, so it is merged apart.
        """
        done_symbols, done_owner = [], []
        for i in [i for i, w in enumerate(words) if len(w) > LONG]:
            done_symbols.append(self.merge_long(words[i]))
            done_owner.append(np.full(len(done_symbols[-1]), i))
            words[i] = b""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], len(self.keys)), len(self.keys))
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(heads, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), lengths)
            active = lowest < len(self.keys)
            if not active.all():
                done_symbols.append(symbols[~active])
                done_owner.append(owner[~active])
                symbols, owner, rank, lowest = symbols[active], owner[active], rank[active], lowest[active]
                if not len(symbols):
                    break
            here = rank == lowest
            if (here[1:] & here[:-1]).any():
                # In a run such as "aaaa" the pairs overlap: take every second one, from the left.
                place = np.arange(len(here))
                run = place - np.maximum.accumulate(np.where(here, -1, place))
                fresh = np.flatnonzero(here & (np.diff(owner, prepend=-1) != 0))
                if len(fresh):
                    first = np.maximum.accumulate(np.where(np.isin(place, fresh), place, -1))
                    run = np.minimum(run, np.where(first >= 0, place - first + 1, run))
                here &= run % 2 == 1
            symbols = np.where(here, self.merged[np.minimum(rank, len(self.merged) - 1)], symbols)
            kept = ~np.concatenate([[False], here[:-1]])
            symbols, owner = symbols[kept], owner[kept]
        owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
        order = np.argsort(owner, kind="stable")
        return (np.concatenate([np.zeros(0, np.int64), *done_symbols])[order],
                np.bincount(owner, minlength=len(words)))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or the number of merges where it has none."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.keys))

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word, in rounds that touch only the places of their pair.

        The places of every pair wait under its rank.  A round takes those of the
        lowest rank, merges them at once and files the pairs that arise, so all
        rounds together look at each place a few times however long the word is.
        """
        symbols = np.append(self.byte_ids[np.frombuffer(word, np.uint8)], -1)
        end = len(symbols) - 1
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def file(places: np.ndarray) -> None:
            rank = self.pair_ranks(symbols[places], symbols[after[places]])
            order = np.argsort(rank, kind="stable")
            order = order[:np.searchsorted(rank[order], len(self.keys))]
            rank, places = rank[order], places[order]
            heads = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for a, b in zip(heads, [*heads[1:], len(rank)]):
                if (key := int(rank[a])) not in waiting:
                    waiting[key] = []
                    heappush(ranks, key)
                waiting[key].append(places[a:b])

        file(np.arange(end - 1))
        while ranks:
            lowest = heappop(ranks)
            places = np.unique(np.concatenate(waiting.pop(lowest)))
            left, right = divmod(int(self.keys[self.place_of[lowest]]), self.size)
            # Places whose symbols were merged away since they were filed hold another pair, or -1.
            places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
            if left == right and len(places) > 1:
                # In a run such as "aaaa" the pairs overlap: take every second one, from the left.
                fresh = np.append(True, after[places[:-1]] != places[1:])
                heads = np.flatnonzero(fresh)
                places = places[(np.arange(len(places)) - np.repeat(heads, np.diff(np.append(heads, len(places))))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self.merged[lowest], -1
            after[places] = after[gone]
            before[after[places]] = places
            touched = np.concatenate([places, before[places]])
            touched = np.unique(touched[touched >= 0])
            file(touched[after[touched] < end])
        return symbols[symbols >= 0]

    def split(self, text: str) -> list[str]:
        if self.split_special is None or not any(s in text for s in self.special):
            return WORDS.findall(text)
        return [w for part in self.split_special.split(text)
                for w in ([part] if part in self.special else WORDS.findall(part))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.merge([b"" if w in self.special else w.encode() for w in words])
        named = [i for i, w in enumerate(words) if w in self.special]
        if named:
            ids = np.insert(ids, (np.cumsum(sizes) - sizes)[named], [self.special[words[i]] for i in named])
            sizes[named] = 1
        return ids, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and how many each text has."""
        return self.known([self.split(t) for t in texts])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of each run of ``sizes`` ids; broken UTF-8 becomes U+FFFD."""
        return [t.decode("utf-8", "replace") for t in cut(*self.pieces.write(ids), sizes)]


def cut(written: bytes, ends: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Split what was written for many numbers into one string for each run of ``sizes`` numbers."""
    stops = np.concatenate([[0], ends])[np.cumsum(sizes)].tolist()
    return [written[a:b] for a, b in zip([0, *stops], stops)]


@lru_cache(maxsize=2)
def codec(source: str) -> Codec:
    """One codec for each tokenizer in a Python worker, kept between batches and tasks."""
    return Codec(source)


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every document row and decode its ids again, with digests of both.

    ``ids_sha256`` is taken over the decimal ids joined by commas, and
    ``decoded_sha256`` over the decoded text.  Null texts count as empty ones.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(path))

    def work(block):
        own = codec(source.value)
        ids, sizes = own.encode(_texts(block.column(1)))
        listed = [hashlib.sha256(t[:-1]).hexdigest() for t in cut(*own.decimals.write(ids), sizes)]
        decoded = [hashlib.sha256(t.encode()).hexdigest() for t in own.decode(ids, sizes)]
        return pa.record_batch([block.column(0), pa.array(sizes, pa.int64()), pa.array(listed), pa.array(decoded)],
                               names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", limit=2 << 20)


def token_ids(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) for every document row; null texts have no tokens."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(path))

    def work(block):
        ids, sizes = codec(source.value).encode(_texts(block.column(1)))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.record_batch([block.column(0), pa.array(sizes, pa.int64()),
                                pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                               names=["doc_id", "n_tokens", "token_ids"])
    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, n_tokens long, token_ids array<int>", limit=2 << 20)
