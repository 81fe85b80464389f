"""Toxic texts by subword-bag embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so that an unseen
spelling shares most of its vectors with known ones.  That mean goes through the
softmax, and the odds of a text's words add up, so that one insult counts in a
long text too.  Of a text longer than ``STRETCH`` words the worst stretch decides,
so that length alone makes no text toxic.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket, raw_texts, sized_blocks

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
SIZE = 16
FOLDS, HELD_OUT = 5, 0
SAMPLE_TOXIC, SAMPLE_CLEAN = 1_000, 2_500
KNOWN_WORDS = 400_000
STRETCH = 300
RARE = 0.05
MARKS = string.punctuation.encode()


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(None, MARKS).split()


def gram_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of ``<word>``, word after word, and how many each word has."""
    letters = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
    place, code = np.arange(len(letters)), letters.copy()
    found, owners = [], []
    for n in range(2, GRAMS[-1] + 1):
        code = code[:-1] * np.uint64(257) + letters[n - 1:]
        if n >= GRAMS[0]:
            inside = place[:len(code)] + n <= ends[:len(code)]
            found.append((((code[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32))
            owners.append(owner[:len(code)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], np.bincount(owners, minlength=len(words))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` values."""
    total, ends = np.concatenate([[0.0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def word_means(value: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean value of each word's n-grams; every word has at least one."""
    return np.add.reduceat(value[grams], np.cumsum(sizes) - sizes) / sizes if len(sizes) else np.zeros(0)


def text_odds(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log odds of each text: its words' odds added up; a text without words has next to none."""
    return np.log(np.maximum(_sums(np.exp(np.minimum(odds, 50)), counts), 1e-12))


def worst_stretch(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log odds of each text's stretch of up to ``STRETCH`` words that has the highest."""
    parts = np.maximum(-(-counts // STRETCH), 1)
    sizes, last = np.full(int(parts.sum()), STRETCH), np.cumsum(parts) - 1
    sizes[last] = counts - STRETCH * (parts - 1)
    return np.maximum.reduceat(text_odds(odds, sizes), last - parts + 1) if len(counts) else np.zeros(0)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 120, rate: float = 0.5,
        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Train n-gram vectors and the softmax together; returns each bucket's log odds and the bias.

    Scoring needs only a vector's product with the difference of the two class
    weights, which is what is returned.  Without both labels all texts get the
    same odds for each word.
    """
    rng = np.random.default_rng(7)
    split = [words_of(t) for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    number: dict[bytes, int] = {}
    token = np.fromiter((number.setdefault(w, len(number)) for t in split for w in t), np.int64, int(counts.sum()))
    if not len(number) or len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS), -10.0
    del split
    grams, grams_of = gram_buckets(list(number))
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE))
    weights = rng.normal(0, 0.3, SIZE)
    bias = float(np.log(labels.mean() / counts.mean()))
    seen_v, seen_b = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        odds = (word_means(vectors @ weights, grams, grams_of) + bias)[token]
        whole = text_odds(odds, counts)
        error = (1 / (1 + np.exp(-np.clip(whole, -30, 30))) - labels) / len(labels)
        slope = np.repeat(error, counts) * np.exp(np.minimum(odds - np.repeat(whole, counts), 0))
        by_word = np.bincount(token, slope, len(number))
        by_gram = np.bincount(grams, np.repeat(by_word / grams_of, grams_of), BUCKETS)
        # Steps shrink with the slope a bucket has had; rare n-grams, which mostly hold chance, move least.
        seen_v += by_gram ** 2
        seen_b += slope.sum() ** 2
        scaled = by_gram / (np.sqrt(seen_v) + RARE * np.sqrt(seen_v.max()) + 1e-12)
        step_w = np.clip(scaled @ vectors, -1, 1)
        vectors = vectors * (1 - decay) - rate * scaled[:, None] * weights
        weights = weights - 0.01 * rate * step_w
        bias -= rate * slope.sum() / (np.sqrt(seen_b) + 1e-12)
    return vectors @ weights, float(bias)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most about ``SAMPLE_TOXIC`` toxic and ``SAMPLE_CLEAN`` clean labelled documents.

    Documents of the held-out fold are never used.  The rows are chosen by a
    hash of their id; the bias is then set back to the labels' true shares.
    """
    known = labels.filter((F.col("toxic").isin(0, 1)) & (bucket(F.col("doc_id"), FOLDS) != HELD_OUT)).select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {label: min(1.0, most / max(sizes.get(label, 0), 1)) for label, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))}
    drawn = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000))
    chosen = known.filter(F.when(F.col("label") == 1, drawn < int(1e6 * share[1])).otherwise(drawn < int(1e6 * share[0])))
    # The chosen ids are bounded by the sample size, so they go to the texts and no text is shuffled.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
              .select("label", F.coalesce("text", F.lit("")).alias("text")).toArrow().sort_by([("text", "ascending"), ("label", "ascending")]))
    value, bias = fit(raw_texts(sample["text"].combine_chunks()), np.asarray(sample["label"], dtype=np.int64))
    return value.astype(np.float32), bias + float(np.log(share[0] / share[1]))


class Scorer:
    """Odds of whole texts; remembers the odds of words it has met, up to a bound."""

    def __init__(self, value: np.ndarray, bias: float):
        self.value, self.bias = value, bias
        self.known: dict[bytes, float] = {}

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        split = [words_of(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = [w for w in set().union(*split) if w not in self.known]
        if fresh:
            grams, sizes = gram_buckets(fresh)
            self.known.update(zip(fresh, (word_means(self.value, grams, sizes) + self.bias).tolist()))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        odds = np.fromiter((self.known[w] for t in split for w in t), np.float64, int(counts.sum()))
        return worst_stretch(odds, counts)


def score(docs: DataFrame, value: np.ndarray, bias: float) -> DataFrame:
    """Chance that each document row is toxic; ``predicted`` is 1 from one half on.

    Null and empty texts, which hold no word, score close to 0.  ``held_out``
    tells whether the row's id lies in the fold that training never sees.
    """
    model = docs.sparkSession.sparkContext.broadcast((value, bias))

    def run(batches):
        scorer = Scorer(*model.value)
        for block in sized_blocks(batches):
            chance = 1 / (1 + np.exp(-np.clip(scorer(raw_texts(block.column(2))), -30, 30)))
            yield pa.record_batch([block.column(0), block.column(1), pa.array(chance),
                                   pa.array((chance >= 0.5).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])
    held = F.coalesce(bucket(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")
