"""Language-model scores from a probabilistic suffix tree over the letters of words.

The tree predicts each byte of a word, and the space that ends it, from the
longest kept context of the bytes before it, back to the space that starts the
word.  A context is kept when it is frequent enough and its next-byte
distribution diverges from that of its longest kept suffix.  Distributions are
smoothed with those of the suffix, so that every text has a chance above zero.

As a context never reaches past the start of a word, a text's score is the sum
of its words' scores: each different word is scored once.  Words that training
holds add their own frequency, weighed against the tree's chance by the number
of different words seen.

Above the letters, whole words are contexts too: a word after which other words
follow than elsewhere is a state with its own next-word distribution, which
falls back on the words' scores at large.  Two words are a state in turn when other
words follow them than follow the second alone, and fall back on that one.  Every
pair and every three words seen ``LEAST_PAIR`` times count, however large the corpus,
so these states grow with it.  They stay in Spark tables; tasks hold only the most
frequent words, pairs and threes, a number bounded by their share of the corpus, and
the others are joined.

Words, pairs and threes are looked up by 64-bit hashes.  In pairs, a word stands for
all words with its 32-bit hash, which share what follows them.  A pair whose own
32-bit hash another frequent pair has too is no state.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket, raw_texts, sized_blocks
from tillroll.operators.common import stored

DEPTH = 4               # bytes of context inside a word
TREE_BLOCK = 4_000_000  # entries of the letters' tree that tasks hold at a time
DIVERGENCE = 0.01       # in bits
SMOOTHING = 4.0
LEAST_PAIR = 10         # pairs and threes of words seen less often tell too little
FREQUENT_SHARE = 1e-6   # words and pairs at least this frequent are known to every task: at most 1 / FREQUENT_SHARE
FILTER_BITS = 26        # size of the filters that spare useless look-ups
FOLDS, HELD_OUT = 10, 0
COUNTED_WORDS, COUNTED_PAIRS = 600_000, 4_000_000
SPACE, END = 32, 10     # a space ends each word; a line feed, which no word holds, ends the text
END_WORD = b"\n"
HALF = 0xFFFFFFFF


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, lower-cased in A-Z; which of them each text holds, in order; and text sizes.

    Words stand between ASCII white space.  The end of a text counts as a word of its own.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = split.flatten().dictionary_encode()
    words, at = found.dictionary, np.asarray(found.indices)
    # White space around a text leaves empty words, which do not count.
    full = np.asarray(pc.binary_length(words))[at] > 0
    stops = np.append(0, np.cumsum(full))[np.asarray(split.offsets)]
    return (pa.concat_arrays([words, pa.array([END_WORD.decode()], words.type)]),
            np.insert(at[full], stops[1:], len(words)), np.diff(stops) + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, n_train): how often each word occurs in all documents and in the training fold."""
    def run(batches):
        parts = []

        def summed():
            table = pa.Table.from_batches(parts).group_by("word", use_threads=False).aggregate([("held", "sum"), ("n_train", "sum")])
            return table.select(["word", "held_sum", "n_train_sum"]).rename_columns(["word", "held", "n_train"]).combine_chunks().to_batches()
        for block in sized_blocks(batches):
            words, at, sizes = split_words(block.column(1))
            held = np.repeat(np.asarray(block.column(0).cast(pa.int8())), sizes)
            n, n_held = np.bincount(at, minlength=len(words)), np.bincount(at[held == 1], minlength=len(words))
            full = np.flatnonzero(n)
            parts.append(pa.record_batch([words.take(pa.array(full)).cast(pa.string()), pa.array(n_held[full]), pa.array((n - n_held)[full])],
                                         names=["word", "held", "n_train"]))
            if sum(map(len, parts)) > 2 * COUNTED_WORDS:
                parts = summed()
                if sum(map(len, parts)) > COUNTED_WORDS:
                    yield from parts
                    parts = []
        if parts:
            yield from summed()
    return (docs.select(held_out("doc_id").alias("held"), "text").mapInArrow(run, "word string, held long, n_train long")
            .groupBy("word").agg(F.sum(F.col("held") + F.col("n_train")).alias("n"), F.sum("n_train").alias("n_train")))


def held_out(doc_id: str):
    return F.coalesce(bucket(F.col(doc_id), FOLDS) == HELD_OUT, F.lit(False))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes to predict, their word, and how many bytes of context each has.

    Words are laid out as space, letters, space; the end of a text as space, line feed.
    """
    flat = np.frombuffer(b"".join(b" " + (w if w == END_WORD else w + b" ") for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter((len(w) + (1 if w == END_WORD else 2) for w in words), np.int64, len(words))
    return flat, np.repeat(np.arange(len(words)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _codes(flat: np.ndarray, depth: int) -> np.ndarray:
    """Code of each byte with ``depth`` bytes of context: context length, context, byte; valid from position ``depth`` on."""
    code = flat.copy()
    for d in range(1, depth + 1):
        code[d:] |= flat[:-d] << np.uint64(8 * d)
    return code | np.uint64(depth << 56)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, sorted, and the sum of the counts of each."""
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_letters(words: list[bytes], times: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Codes and counts of the contexts of each length, longest first, in words that occur ``times`` times."""
    flat, owner, before = _letters(words)
    longest = _codes(flat, DEPTH)
    codes, counts = [longest[:0]], [times[:0]]
    for depth in range(DEPTH, -1, -1):
        # Longer contexts cut to this length, and the letters that have no longer one.
        fresh = np.flatnonzero(before >= depth if depth == DEPTH else (before == depth) & (depth > 0))
        letters = np.uint64((1 << 8 * (depth + 1)) - 1)
        level = _merged([(c & letters) | np.uint64(depth << 56) for c in (codes[-1], longest[fresh])],
                        [counts[-1], times[owner[fresh]]])
        codes.append(level[0])
        counts.append(level[1])
    return codes, counts


def context_counts(words: DataFrame) -> DataFrame:
    """(code, n) for each context of up to ``DEPTH`` bytes and the byte after it, over all training words."""
    def run(batches):
        codes, sums = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for block in sized_blocks(batches, 1, 1 << 21):
            found, counts = count_letters(raw_texts(block.column(1)), np.asarray(block.column(0)))
            codes, sums = _merged([codes, *found], [sums, *counts])
            if len(codes) > 2_000_000:
                yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(sums)], names=["code", "n"])
                codes, sums = codes[:0], sums[:0]
        yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(sums)], names=["code", "n"])
    return (words.filter("n_train > 0").select("n_train", "word").mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class SuffixTree:
    """Kept contexts and their next bytes, as sorted code arrays."""
    codes: np.ndarray       # context and next byte seen together
    chances: np.ndarray     # log10 of the smoothed chance
    contexts: np.ndarray    # kept contexts
    unseen: np.ndarray      # log10 of the chance left to the suffix for bytes not seen
    block: int = 0          # which of ``blocks`` parts of the tree this is; parts differ in the last two bytes of context
    blocks: int = 1

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 chance of each word, its end included, as far as this block tells it; the blocks add up."""
        flat, owner, before = _letters(words)
        ours = np.where(before >= 2, (_codes(flat, 2) >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(self.blocks), 0) == self.block
        result, left = np.zeros(len(flat)), (before >= 1) & ours
        for depth in range(DEPTH, -1, -1):
            at = np.flatnonzero(left & (before >= depth))
            code = _codes(flat, depth)[at]
            seen, place = _find(self.codes, code)
            result[at[seen]] += self.chances[place[seen]]
            left[at[seen]] = False
            kept, place = _find(self.contexts, code[~seen] >> np.uint64(8))
            result[at[~seen][kept]] += self.unseen[place[kept]]
        result[left] += -log10(256)
        return np.bincount(owner, result, len(words))


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
    place = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return table[place] == codes, place


def grow(codes: np.ndarray, counts: np.ndarray) -> SuffixTree:
    """Keep the contexts that tell more than their longest kept suffix, from short to long, and smooth them."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order].astype(float)
    depths = (codes >> np.uint64(56)).astype(int)
    tree = SuffixTree(codes[:0], counts[:0], codes[:0], counts[:0])
    for depth in range(DEPTH + 1):
        level, n = codes[depths == depth], counts[depths == depth]
        if not len(level):
            continue
        context, place = np.unique(level >> np.uint64(8), return_inverse=True)
        total = np.bincount(place, n)
        # Chance of each byte under the longest kept suffix, found as in scoring.
        parent, open_ = np.zeros(len(level)), np.ones(len(level), bool)
        for d in range(depth - 1, -1, -1):
            part = (level & np.uint64((1 << 8 * (d + 1)) - 1)) | np.uint64(d << 56)
            seen, at = _find(tree.codes, part)
            parent[open_ & seen] += tree.chances[at[open_ & seen]]
            kept, at = _find(tree.contexts, part >> np.uint64(8))
            kept &= open_ & ~seen
            parent[kept] += tree.unseen[at[kept]]
            open_ &= ~seen
        parent[open_] -= log10(256)
        share = n / total[place]
        gain = np.bincount(place, share * (np.log2(share) - parent / log10(2)))
        good = (gain >= DIVERGENCE) | (depth == 0)
        chance = np.log10((n + SMOOTHING * 10 ** parent) / (total[place] + SMOOTHING))
        new, keys = good[place], [tree.codes, level[good[place]]]
        merged = np.concatenate(keys)
        order, at = np.argsort(merged), np.concatenate([tree.contexts, context[good]])
        tree = SuffixTree(merged[order], np.concatenate([tree.chances, chance[new]])[order], np.sort(at), np.concatenate(
            [tree.unseen, np.log10(SMOOTHING / (total[good] + SMOOTHING))])[np.argsort(at)])
    return tree


def spelling(words: DataFrame) -> DataFrame:
    """``words`` with ``chance``: how likely the letters' tree spells each, in log10.

    The tree is learned from the words themselves, weighed by ``n_train``.  Of a
    tree larger than ``TREE_BLOCK`` tasks get one block after the other.
    """
    counted = stored(context_counts(words), "letter-contexts")
    blocks = counted.count() // TREE_BLOCK + 1
    short, ending = F.shiftrightunsigned("code", 56) < 2, F.shiftrightunsigned("code", 8).bitwiseAND(F.lit(0xFFFF))
    words = words.withColumn("chance", F.lit(0.0))
    for block in range(blocks):
        part = counted.filter(short | (ending % blocks == block)).toArrow()
        tree = words.sparkSession.sparkContext.broadcast(replace(
            grow(np.asarray(part["code"]).view(np.uint64), np.asarray(part["n"])), block=block, blocks=blocks))

        def rate(batches, tree=tree):
            for rows in sized_blocks(batches, 0, 1 << 20):
                chance = np.asarray(rows.column(3)) + tree.value.score(raw_texts(rows.column(0)))
                yield rows.set_column(3, "chance", pa.array(chance))
        words = words.select("word", "n", "n_train", "chance").mapInArrow(rate, "word string, n long, n_train long, chance double")
        if block + 1 < blocks:
            words = stored(words, "spelled-words")
    return words


def _first_half(key):
    """The upper 32 bits of a key, for columns and arrays alike; in a pair, the word before."""
    return F.shiftrightunsigned(key, 32) if isinstance(key, Column) else (key.view(np.uint64) >> np.uint64(32)).view(np.int64)


def _slot(key):
    """Place of a key in a filter, for columns and arrays alike."""
    last = (1 << FILTER_BITS) - 1
    return _first_half(key).bitwiseXOR(key).bitwiseAND(F.lit(last)) if isinstance(key, Column) else (_first_half(key) ^ key) & last


def _pair_hash(pair):
    """32-bit hash of a pair key, for columns and arrays alike."""
    before = _first_half(pair)
    if isinstance(pair, Column):
        return F.shiftleft(before, 11).bitwiseXOR(F.shiftright(before, 21)).bitwiseXOR(pair).bitwiseAND(F.lit(HALF))
    return (before << 11 ^ before >> 21 ^ pair) & HALF


def key_filter(keys: DataFrame) -> np.ndarray:
    """One bit for each slot that a ``key`` takes; of one size, however many keys there are."""
    words = keys.select(_slot(F.col("key")).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    found, table = words.toArrow(), np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[np.asarray(found["at"])] = np.asarray(found["bits"])
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not in the filter."""
    slot = _slot(keys)
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different words; which of them each text holds, in order; the key of each pair with the word before; text sizes.

    An end follows each text, and the first word of a text follows an end.
    """
    words, at, sizes = split_words(texts)
    keys = np.fromiter(map(word_key, words.to_numpy(zero_copy_only=False)), np.uint64, len(words)).view(np.int64)
    after = (keys & HALF)[at]
    return keys, at, np.append(after[-1:], after[:-1]) << 32 | after, sizes


def word_key(word: bytes | str) -> int:
    """The hash that Spark's ``xxhash64`` gives the word, unsigned."""
    return xxhash.xxh64_intdigest(word, 42)


def threes(pairs: np.ndarray, able: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that follow a pair marked in ``able``, and the key of each with the two words before it.

    The end before a text is the first word's only context.
    """
    at = np.flatnonzero(able[:-1] & (pairs[:-1] & HALF != word_key(END_WORD) & HALF)) + 1
    return at, _pair_hash(pairs[at - 1]) << 32 | pairs[at] & HALF


def distinct_keys(texts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text with each of its keys once, in order, and how often the text has it."""
    order = np.argsort(keys)
    order = order[np.argsort(texts[order], kind="stable")]
    texts, keys, new = texts[order], keys[order], np.ones(len(keys), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    first = np.flatnonzero(new)
    return texts[first], keys[first], np.diff(np.append(first, len(keys)))


def totals(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, in order, and how often each occurs.  Sorts ``keys`` in place."""
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    first = np.flatnonzero(new)
    return keys[first], np.diff(first, append=len(keys))


def _key_counts(docs: DataFrame, find) -> DataFrame:
    """(key, n): how often each of the keys that ``find`` takes from the words of texts occurs in training."""
    def run(batches):
        found = []

        def drain():
            distinct, n = totals(np.concatenate([np.zeros(0, np.int64), *found]))
            found.clear()
            return pa.record_batch([pa.array(distinct), pa.array(n)], names=["key", "n"])
        for block in sized_blocks(batches):
            found.append(find(*read_words(block.column(0))[:3]))
            if sum(map(len, found)) > COUNTED_PAIRS:
                yield drain()
        yield drain()
    return docs.filter(~held_out("doc_id")).select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, able: np.ndarray) -> DataFrame:
    """(key, n): how often two words follow each other in training, for words that may be in the filter ``able``."""
    able = docs.sparkSession.sparkContext.broadcast(able)

    def find(keys, at, pairs):
        may = may_hold(able.value, keys)[at]
        return pairs[may & np.concatenate([may[-1:], may[:-1]])]
    return _key_counts(docs, find)


def three_counts(docs: DataFrame, able: np.ndarray) -> DataFrame:
    """(key, n): how often three words follow each other in training, for pairs that may be in the filter ``able``."""
    able = docs.sparkSession.sparkContext.broadcast(able)

    def find(_keys, _at, pairs):
        may = may_hold(able.value, pairs)
        at, found = threes(pairs, may)
        return found[may[at]]
    return _key_counts(docs, find)


def _diverging(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts whose next-word distribution diverges from that of their suffix.

    ``known`` holds (key, n, before, own, share): the context, and the chance of the
    word after it under the suffix and under the context.  Returns (half, shift), what
    a kept context changes for any next word, and (key, n, chance, gain), the chance of
    the word in the end and what its key adds to the shift.  Shift and gain are in log10.
    What the known words of a context leave over goes to all others, in proportion to
    their chances under the suffix.
    """
    left, rest = F.greatest(1 - F.col("seen"), F.lit(1e-12)), F.greatest(1 - F.col("owned"), F.lit(1e-12))
    states = (known.groupBy("before").agg(F.sum("share").alias("seen"), F.sum("own").alias("owned"),
                                          F.sum(F.col("share") * F.log2(F.col("share") / F.col("own"))).alias("told"))
              .filter(F.col("told") + left * F.log2(left / rest) >= DIVERGENCE)
              .select(F.col("before").alias("half"), F.log10(left / rest).alias("shift")))
    is_kept = F.col("half").isNotNull()
    gains = known.join(states, F.col("before") == F.col("half"), "left").select(
        "key", "n", F.when(is_kept, F.col("share")).otherwise(F.col("own")).alias("chance"),
        F.when(is_kept, F.log10(F.col("share") / F.col("own")) - F.col("shift")).otherwise(0.0).alias("gain"))
    return states, gains


def word_states(pairs: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the words whose next-word distribution diverges from that of all words.

    ``pairs`` holds (key, n), ``words`` (key, n_train, chance).  Returns the states
    and what each pair adds, as ``_diverging`` does.
    """
    half = words.groupBy(F.col("key").bitwiseAND(F.lit(HALF)).alias("half")).agg(
        F.sum("n_train").alias("total"), F.sum(F.pow(F.lit(10.0), "chance")).alias("own"))
    return _diverging(
        pairs.withColumn("before", _first_half(F.col("key"))).withColumn("after", F.col("key").bitwiseAND(F.lit(HALF)))
        .join(half.select(F.col("half").alias("before"), "total"), "before")
        .join(half.select(F.col("half").alias("after"), "own"), "after")
        .select("key", "n", "before", "own", (F.col("n") / (F.col("total") + SMOOTHING)).alias("share")))


def pair_states(counts: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the pairs whose next-word distribution diverges from that of their second word.

    ``counts`` holds (key, n) of three words, ``pairs`` (key, n, chance).  Distributions
    are smoothed with those of the second word.  Returns the states, by pair key, and
    what each three words add, as ``_diverging`` does.
    """
    contexts = (pairs.groupBy(_pair_hash(F.col("key")).alias("hash"))
                .agg(F.max("key").alias("before"), F.max("n").alias("total"), F.count(F.lit(1)).alias("sharing"))
                .filter("sharing = 1").drop("sharing"))
    last = F.shiftleft(F.col("before").bitwiseAND(F.lit(HALF)), 32).bitwiseOR(F.col("key").bitwiseAND(F.lit(HALF)))
    return _diverging(
        counts.join(contexts, _first_half(F.col("key")) == F.col("hash")).withColumn("last", last)
        .join(pairs.select(F.col("key").alias("last"), F.col("chance").alias("own")), "last")
        .select("key", "n", "before", "own", ((F.col("n") + SMOOTHING * F.col("own")) / (F.col("total") + SMOOTHING)).alias("share")))


def score(docs: DataFrame) -> DataFrame:
    """Scores of every document row under a unigram base and under the suffix tree.

    Both learn from the documents outside the held-out fold.  ``n_tokens`` counts
    the words and one end; ``n_known`` those that occur in training, whose size
    is ``train_tokens``.  Null and empty texts hold the end only; rows that repeat
    an id and a text are scored once and returned as often as they occur.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(docs), "words")
    every, total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0)),
                                        F.count_if(F.col("n_train") > 0)).first()
    floor = log10(total + 0.1 * (distinct + 1))
    # A word that training knows is a state of its own, smoothed with the tree's chance of spelling it.
    spelled = F.col("n_train") + distinct * F.pow(F.lit(10.0), "chance")
    rated = stored(spelling(counts).select(
        F.xxhash64("word").alias("key"), "n", "n_train", (F.log10(F.col("n_train") + 0.1) - floor).alias("base"),
        F.when(spelled > 0, F.log10(spelled) - log10(max(total + distinct, 1))).otherwise(F.col("chance")).alias("chance")), "rated-words")
    is_frequent = F.col("n") >= max(1.0, FREQUENT_SHARE * every)

    able = key_filter(rated.filter(F.col("n_train") >= LEAST_PAIR).select("key"))
    pairs = stored(pair_counts(docs, able).filter(F.col("n") >= LEAST_PAIR), "word-pairs")
    states, of_pairs = (stored(t, name) for t, name in zip(word_states(pairs, rated), ("word-states", "pair-gains")))
    counted = stored(three_counts(docs, key_filter(of_pairs.select("key"))).filter(F.col("n") >= LEAST_PAIR), "word-threes")
    longer, of_threes = (stored(t, name) for t, name in zip(pair_states(counted, of_pairs), ("pair-states", "three-gains")))
    # Each word of a text has one follower, so what a state changes for any next word can be added to the state's own word or pair.
    gains = stored(of_pairs.join(longer, F.col("key") == F.col("half"), "left")
                   .select("key", "n", (F.col("gain") + F.coalesce("shift", F.lit(0.0))).alias("gain"))
                   .unionByName(of_threes.select("key", "n", "gain")).filter("gain != 0"), "gains")
    half = F.col("key").bitwiseAND(F.lit(HALF))
    shifted = rated.join(states, half == F.col("half"), "left").withColumn("shift", F.coalesce("shift", F.lit(0.0)))
    top = shifted.filter(is_frequent).select("key", F.col("n_train") > 0, "base", F.col("chance") + F.col("shift")).toArrow().sort_by("key")
    often = F.col("n") >= max(1.0, FREQUENT_SHARE * total)
    top_gains = gains.filter(often).select("key", "gain").toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((*map(np.asarray, top.columns), key_filter(gains.select("key")), *map(np.asarray, top_gains.columns)))

    def add_up(batches):
        """One row with the sums over frequent words, pairs and threes for each text, and one for each of its others."""
        top_words, *sums, kept, known_gains, gain = model.value
        known, base, chance = (np.append(x, 0) for x in sums)
        for block in sized_blocks(batches, 1, 1 << 21):
            texts = raw_texts(block.column(1))
            keys, words, pair, sizes = read_words(block.column(1))
            is_top, place = _find(top_words, keys)
            at, keys = np.where(is_top, place, -1)[words], keys[words]
            starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), sizes)
            value = chance[at]
            may = may_hold(kept, pair)
            after, three = threes(pair, may)
            met = may_hold(kept, three)
            met, found = np.append(np.flatnonzero(may), after[met]), np.append(pair[may], three[met])
            order = np.argsort(found)      # sorted keys are found much faster
            met, found = met[order], found[order]
            seen, place = _find(known_gains, found)
            np.add.at(value, met[seen], gain[place[seen]])
            rare = np.flatnonzero(at < 0)
            of_text, others, n = distinct_keys(np.append(owner[rare], owner[met[~seen]]), np.append(keys[rare], found[~seen]))
            text = np.append(np.arange(len(texts)), of_text)
            own = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)).view(np.int64)
            # Most rows are of single keys: they hold no sums, and so stay small.
            sums = pa.StructArray.from_arrays(
                [pa.array(np.add.reduceat(x, starts)) for x in (known[at], base[at], value)] + [pa.array(sizes)],
                names=["known", "base", "chance", "tokens"])
            columns = {
                "doc_id": block.column(0).take(pa.array(text)),
                "text": pa.array(own[text]),
                # The text's own hash meets no word, and spreads these rows over the join's tasks.
                "key": pa.array(np.append(own, others)),
                "n": pa.array(np.append(np.zeros(len(texts), np.int64), n)),
                "sums": pa.concat_arrays([sums, pa.nulls(len(others), sums.type)])}
            yield pa.record_batch(list(columns.values()), names=list(columns))
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        add_up, "doc_id long, text long, key long, n long, sums struct<known: long, base: double, chance: double, tokens: long>")
    rare = shifted.filter(~is_frequent).select("key", (F.col("n_train") > 0).cast("int").alias("w_known"), F.col("base").alias("w_base"),
                                               (F.col("chance") + F.col("shift")).alias("w_chance"))
    rare = rare.unionByName(gains.filter(~often).select("key", F.lit(0).alias("w_known"), F.lit(0.0).alias("w_base"),
                                                        F.col("gain").alias("w_chance")))
    copies = F.col("copies")
    return (parts.join(rare, "key", "left")
            .groupBy("doc_id", "text").agg(
                F.count("sums").alias("copies"), F.sum("sums.tokens").alias("tokens"),
                *(F.sum(F.coalesce(f"sums.{c}", F.col("n") * F.col(f"w_{c}"))).alias(c) for c in ("known", "base", "chance")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .select("doc_id", held_out("doc_id").alias("held_out"), (F.col("tokens") / copies).cast("long").alias("n_tokens"),
                    (F.col("known") / copies).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") / copies).alias("base_score"), (F.col("chance") / copies).alias("score")))
