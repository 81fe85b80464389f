"""Quality rules: document statistics, two fixed floors and boosted trees over the statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import boosting
from tillroll.llm.common import map_blocks, raw_texts, sized_blocks

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))
UPPER = bytes(range(65, 91))
NOT_UPPER = bytes(set(range(256)) - set(UPPER))
NOT_DIGIT = bytes(set(range(256)) - set(range(48, 58)))
PUNCTUATION = string.punctuation.encode()
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics that the trees read, and the way quality may go as each grows:
# more junk symbols, repeated lines or repeated phrases never make a text better.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": 0, "digit_share": 0, "punctuation_share": 0, "exclaim_share": 0, "distinct_share": 0,
    "words_per_line": 0,
}


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    number = {w: i for i, w in enumerate(set(words))}
    windows = len(words) - size + 1
    if windows < 2 or len(number) == len(words):
        return 0
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    keys, span = codes[:windows], len(number)
    for k in range(1, size):
        if span * len(number) >= 1 << 62:
            keys, span = np.unique(keys, return_inverse=True)[1], windows
        keys, span = keys * len(number) + codes[k:k + windows], span * len(number)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(keys, twice)
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k:k + windows] |= found
    return int(covered.sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The base counts of a text, then counts of upper case, digits, punctuation, '!', lines and distinct words."""
    words = text.split()
    filled = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACE + LATER_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(filled) - len(set(filled)),
            repeated_words(words), len(text.translate(None, NOT_UPPER)), len(text.translate(None, NOT_DIGIT)),
            len(text) - len(text.translate(None, PUNCTUATION)),
            text.count(b"!"), len(filled), len(set(words)))


def features(counts: np.ndarray) -> np.ndarray:
    """Tree features, one column for each name in ``FEATURES``, from rows of ``statistics``."""
    words, chars, symbols, dup, repeat, upper, digits, marks, exclaim, lines, distinct = counts.T.astype(float)
    some_words, some_chars, some_lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.stack([np.log1p(words), chars / some_words, symbols / some_words, dup / some_lines,
                     repeat / some_words, upper / some_chars, digits / some_chars, marks / some_chars,
                     exclaim / some_words, distinct / some_words, words / some_lines], axis=1)


def _counts(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t) for t in raw_texts(texts)], np.int64).reshape(-1, 11)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> boosting.Trees:
    """Fit the trees on about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds (doc_id, quality 0/1); rows with a null in either are left
    out.  Without labels the model keeps everything that the floors let through.
    """
    known = labels.filter("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
    count = known.count()
    chosen = known.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(1e6 * min(1, rows / max(count, 1))))

    def work(block):
        counts = _counts(block.column(1))
        return pa.record_batch([block.column(0), pa.array(list(counts), pa.list_(pa.int64()))], names=["label", "counts"])

    # The chosen ids are bounded by the sample size, so they go to the texts and no text is shuffled.
    sample = map_blocks(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
                        .select("label", "text"), work, "label int, counts array<long>").toPandas()
    counts = np.array(sample["counts"].tolist(), np.int64).reshape(-1, 11)
    order = np.lexsort(counts.T)
    return boosting.fit(features(counts)[order], sample["label"].to_numpy(int)[order], np.array(list(FEATURES.values())))


def _verdicts(counts: np.ndarray, model: boosting.Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, repeat = counts[:, 0], counts[:, 4]
    failed = (words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * words)
    score = 1 / (1 + np.exp(-model.margin(features(counts)))) if len(model.value) else np.ones(len(counts))
    return failed, ~failed & (score >= 0.5), score


def judge(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """Statistics and verdict of every document row.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; ``kept`` also needs a tree score of at
    least 0.5.  Null and empty texts have no words and fail.
    """
    def work(block):
        counts = _counts(block.column(1))
        failed, kept, score = _verdicts(counts, model)
        columns = [block.column(0), *(pa.array(counts[:, i]) for i in range(len(BASE))),
                   pa.array(failed), pa.array(kept), pa.array(score)]
        return pa.record_batch(columns, names=["doc_id", *BASE, "base_failed", "kept", "quality_score"])
    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, " + "".join(
        f"{name} long, " for name in BASE) + "base_failed boolean, kept boolean, quality_score double")


def keep_good(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """The document rows that pass the floors and the trees, all columns unchanged."""
    at = docs.columns.index("text")

    def run(batches):
        for block in sized_blocks(batches, at):
            yield block.filter(pa.array(_verdicts(_counts(block.column(at)), model)[1]))
    return docs.mapInArrow(run, docs.schema)
