"""The language of texts, from a recurrent network that reads their bytes in both directions.

Two gated recurrent layers run over windows of the text, one from each side.
At every byte their states together give the chances of the languages; a text's
chances are those of all its bytes, averaged.  The network is trained in numpy
by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket, map_blocks, raw_texts, sized_blocks, spans

SIZE = 16               # state of each direction
WINDOW = 64             # bytes the network reads in one go
BATCH = 1024            # windows it reads side by side
FOLDS, HELD_OUT = 4, 2
SAMPLE = 400            # documents of each language to learn from, about
SAMPLE_WINDOWS = 8      # windows taken from each of them
STEPS, LEARNT, RATE = 150, 256, 0.02
SPACE = 32


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes, the text of each row, and how many bytes of it are text.

    The last row of a text is filled up with spaces; an empty text has no row.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), rows)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)) * WINDOW
    filled = np.minimum(sizes[owner] - place, WINDOW)
    letters = np.full(len(owner) * WINDOW, SPACE, np.uint8)
    letters[spans(np.arange(len(owner)) * WINDOW, filled)] = np.frombuffer(b"".join(texts), np.uint8)
    return letters.reshape(-1, WINDOW), owner, filled


def squash(values: np.ndarray) -> np.ndarray:
    """``x / (1 + |x|)`` in place: the shape of tanh at a fifth of its cost."""
    size = np.abs(values)
    size += 1
    values /= size
    return values


def squash_slope(squashed: np.ndarray) -> np.ndarray:
    return (1 - np.abs(squashed)) ** 2


@dataclass
class Network:
    """Weights; the first axis of each is the direction, then for the layers the gate (update, reset, candidate).

    ``letters`` is added for the byte read, ``states`` multiplies the last state.
    """
    letters: np.ndarray     # 2, 3, 256, SIZE
    states: np.ndarray      # 2, 3, SIZE, SIZE
    labels: np.ndarray      # 2, SIZE, languages
    bias: np.ndarray        # languages

    @classmethod
    def random(cls, languages: int, rng) -> Network:
        return cls(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in (
            (2, 3, 256, SIZE), (2, 3, SIZE, SIZE), (2, SIZE, languages))), np.zeros(languages, np.float32))

    def read(self, letters: np.ndarray, side: int):
        """Walk windows, given as (place, window), from one side; yields each place, the states after it and the gates."""
        add, times = self.letters[side], self.states[side]
        state = np.zeros((letters.shape[1], SIZE), np.float32)
        # A gate lies between 0 and 1: (1 + squashed) / 2 for updates, 1 + squashed for resets, their half inside the weights.
        for at in (range(len(letters)) if side == 0 else range(len(letters) - 1, -1, -1)):
            before = state
            update, reset, fresh = (add[gate].take(letters[at], 0) for gate in range(3))
            update += before @ times[0]
            squash(update)
            update += 1
            update *= 0.5
            reset += before @ times[1]
            squash(reset)
            reset += 1
            recalled = before @ times[2]
            fresh += reset * recalled
            squash(fresh)
            state = fresh - before
            state *= update
            state += before
            yield at, state, (before, update, reset, recalled, fresh)

    def chances(self, letters: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Chance of each language at each place, as (place, language, window); ``kept`` collects the walk."""
        odds = np.zeros((len(letters), len(self.bias), letters.shape[1]), self.bias.dtype)
        odds += self.bias[:, None]
        for side in range(2):
            for step in self.read(letters, side):
                odds[step[0]] += self.labels[side].T @ step[1].T
                if kept is not None:
                    kept[side].append(step)
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def slopes(self, letters: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss over all places, in the order of the fields."""
        kept = [], []
        error = self.chances(letters, kept)
        error[:, wanted, np.arange(len(wanted))] -= 1
        error /= letters.size
        by_letter, by_state, by_label = (np.zeros_like(w) for w in (self.letters, self.states, self.labels))
        for side in range(2):
            times, after = self.states[side], 0
            gates = np.empty((3, *letters.shape, SIZE), self.bias.dtype)
            for at, state, (before, update, reset, recalled, fresh) in reversed(kept[side]):
                by_label[side] += (error[at] @ state).T
                after = after + error[at].T @ self.labels[side].T
                on_fresh = after * update * squash_slope(fresh)
                on_update = after * (fresh - before) * 0.5 * squash_slope(2 * update - 1)
                on_reset = on_fresh * recalled * squash_slope(reset - 1)
                on_recalled = on_fresh * reset
                after = after * (1 - update) + on_update @ times[0].T + on_reset @ times[1].T + on_recalled @ times[2].T
                for gate, slope in enumerate((on_update, on_reset, on_recalled)):
                    by_state[side, gate] += before.T @ slope
                gates[:, at] = on_update, on_reset, on_fresh
            order = np.argsort(letters, axis=None, kind="stable")
            heads = np.flatnonzero(np.diff(letters.ravel()[order].astype(int), prepend=-1))
            by_letter[side][:, letters.ravel()[order][heads]] = np.add.reduceat(
                gates.reshape(3, -1, SIZE)[:, order], heads, axis=1)
        return [by_letter, by_state, by_label, error.sum(axis=(0, 2))]


def fit(letters: np.ndarray, wanted: np.ndarray, languages: int, steps: int = STEPS) -> Network:
    """Train on windows (one a row) whose language numbers are ``wanted``."""
    rng = np.random.default_rng(5)
    network = Network.random(languages, rng)
    weights = [network.letters, network.states, network.labels, network.bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(letters), LEARNT)
        rate = RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weight, slope, mean, square in zip(weights, network.slopes(letters[chosen].T, wanted[chosen]), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return network


def train(docs: DataFrame) -> tuple[list[str], Network | None]:
    """Languages found, sorted, and the network that tells them apart.

    Learns from about ``SAMPLE`` documents of each non-null ``lang`` outside the
    held-out fold, chosen by a hash of the id, and at most ``SAMPLE_WINDOWS``
    windows spread over each of them.  Without any labelled text there is no
    language and no network.
    """
    known = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0) & (bucket(F.col("doc_id"), FOLDS) != HELD_OUT))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], None
    share = F.element_at(F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, SAMPLE / sizes[n])))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    chosen = known.filter(drawn < share).select("lang", "text")

    def cut(batches):
        for block in sized_blocks(batches):
            letters, owner, _ = windows(raw_texts(block.column(1)))
            rows = np.bincount(owner, minlength=block.num_rows)
            taken = np.minimum(rows, SAMPLE_WINDOWS)
            number = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
            at = np.repeat(np.cumsum(rows) - rows, taken) + number * np.repeat(rows, taken) // np.repeat(taken, taken)
            yield pa.record_batch([block.column(0).take(pa.array(owner[at])),
                                   pa.array([w.tobytes() for w in letters[at]], pa.binary())], names=["lang", "letters"])
    sample = chosen.mapInArrow(cut, "lang string, letters binary").toArrow().sort_by([("lang", "ascending"), ("letters", "ascending")])
    letters = np.frombuffer(b"".join(sample["letters"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    number = {n: i for i, n in enumerate(names)}
    wanted = np.array([number[n] for n in sample["lang"].to_pylist()])
    # Each language weighs the same, however many windows it has.
    rng, each = np.random.default_rng(3), max(np.bincount(wanted))
    even = np.concatenate([rng.choice(np.flatnonzero(wanted == i), each) for i in np.unique(wanted)])
    return names, fit(letters[even], wanted[even], len(names))


def rate(texts: list[bytes], network: Network) -> np.ndarray:
    """Chance of each language for each text, averaged over all its bytes; zeros for an empty text."""
    letters, owner, filled = windows(texts)
    total = np.zeros((len(letters), len(network.bias)))
    for at in range(0, len(letters), BATCH):
        chances = network.chances(np.ascontiguousarray(letters[at:at + BATCH].T))
        chances *= (np.arange(WINDOW)[:, None] < filled[at:at + BATCH])[:, None]
        total[at:at + BATCH] = chances.sum(axis=0).T
    summed = np.stack([np.bincount(owner, column, len(texts)) for column in total.T], axis=1)
    return summed / np.maximum(summed.sum(axis=1, keepdims=True), 1e-12)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify(docs: DataFrame, names: list[str], network: Network | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document row.

    Texts that are null or hold no letter are ``und`` with score 0, and so are
    all texts where nothing was learned.  ``held_out`` tells whether the row's id
    lies in the fold that training never sees.
    """
    model = docs.sparkSession.sparkContext.broadcast((names, network))

    def work(block):
        names, network = model.value
        texts = [t if network and has_letter(t) else b"" for t in raw_texts(block.column(2))]
        chances = rate(texts, network) if network else np.zeros((len(texts), 1))
        best = chances.argmax(axis=1)
        return pa.record_batch([block.column(0), block.column(1),
                                pa.array([names[i] if t else "und" for i, t in zip(best, texts)], pa.string()),
                                pa.array(chances.max(axis=1))], names=["doc_id", "held_out", "lang_pred", "score"])
    held = F.coalesce(bucket(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return map_blocks(docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), "text"), work,
                      "doc_id long, held_out boolean, lang_pred string, score double", limit=1 << 20)
