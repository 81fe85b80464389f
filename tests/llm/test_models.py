"""Toxicity on held-out texts, and language-model scores against plain Python."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import sentence, table
from tillroll.llm import suffix_tree, toxicity


def test_toxic_words_are_found_in_held_out_texts(spark, no_docs):
    # Insults made up for the test; some spellings occur in few texts only.
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(700):
        words = sentence(rng, rng.randint(10, 120)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["gronkwit", "GRONKWIT!", "gronkwits", "zuffhead", "zuffheaded"])
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, rows + [(900, None, "s"), (901, "", "s"), (None, "a", "s")])
    known = spark.createDataFrame(labels + [(None, 1), (1000, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, *toxicity.train(docs, known)).collect()
    assert len(got) == 703 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.doc_id < 700]
    assert all(r.held_out for r in held) and sum(r.held_out for r in got if r.doc_id is None) == 0
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert toxicity.score(no_docs, *toxicity.train(no_docs, known)).count() == 0


def test_toxicity_equals_a_plain_sum_and_does_not_grow_with_length():
    rng, values = np.random.default_rng(3), np.random.default_rng(4).normal(0, 3, toxicity.BUCKETS)
    names = sentence(random.Random(3), 400).split()

    def word_odds(word):
        letters, found = f"<{word}>".encode(), []
        for n in toxicity.GRAMS:
            for i in range(len(letters) - n + 1):
                code = 0
                for letter in letters[i:i + n]:
                    code = code * 257 + letter
                found.append(values[((code + n) * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 46])
        return np.mean(found) - 9
    scorer = toxicity.Scorer(values, -9.0)
    texts = [[names[k] for k in rng.integers(0, 400, n)] for n in (1, 7, 299, 300, 301, 900, 2000)]
    want = [max(math.log(sum(math.exp(word_odds(w)) for w in text[a:a + toxicity.STRETCH])) for a in range(0, len(text), toxicity.STRETCH))
            for text in texts]
    assert scorer([" ".join(t).encode() for t in texts]) == pytest.approx(want)
    assert scorer([b"", " ".join(texts[3] * 200).encode()])[1] == pytest.approx(want[3])


def test_base_scores_equal_a_plain_count(odd_docs, odd_rows, no_docs):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    def held(i):
        return i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t, _ in odd_rows if not held(i) for w in tokens(t))
    total = sum(counts.values())
    want = sorted(((i, held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                    sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t)))
                   for i, t, _ in odd_rows), key=str)
    got = sorted(map(tuple, suffix_tree.score(odd_docs).collect()), key=str)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    assert all(r[6] < 0 for r in got)
    assert suffix_tree.score(no_docs).count() == 0


def test_next_letters_form_a_distribution():
    rng = random.Random(1)
    words = Counter(sentence(rng, 5000).encode().split())
    flat, owner, before = suffix_tree._letters(list(words))
    weight = np.array(list(words.values()))[owner]
    codes, sums = [], []
    for depth in range(suffix_tree.DEPTH + 1):
        at = before >= max(1, depth)
        codes.append(suffix_tree._codes(flat, depth)[at])
        sums.append(weight[at])
    codes, place = np.unique(np.concatenate(codes), return_inverse=True)
    sums = np.bincount(place, np.concatenate(sums))
    counted = suffix_tree._merged(*suffix_tree.count_letters(list(words), np.array(list(words.values()))))
    assert np.array_equal(counted[0], codes) and np.array_equal(counted[1], sums)
    tree = suffix_tree.grow(codes, sums)
    assert 1 < len(tree.contexts) < len(np.unique(codes >> np.uint64(8)))
    # The chances of all one-letter endings of a known start add up to no more than one.
    for start in (b"", b"ba", b"morvi"):
        ends = [start + bytes([b]) for b in range(33, 256)]
        joint = 10 ** tree.score(ends)
        assert 0 < joint.sum() <= 1
    assert tree.score([b"bako"])[0] > tree.score([b"okab"])[0]


def test_next_words_form_a_distribution(spark):
    rng = random.Random(2)
    words = sentence(rng, 300).split()
    text = [w for i in (rng.randrange(299) for _ in range(4000)) for w in words[i:i + rng.randint(1, 2)]]
    counts = Counter(text)
    unseen = 50 / (len(text) + 50)      # some chance is left to words not seen
    keys = {w: suffix_tree.word_key(w.encode()) for w in counts}
    signed = {w: k - (k >> 63 << 64) for w, k in keys.items()}
    table_ = spark.createDataFrame([(signed[w], n, math.log10(n / (len(text) + 50))) for w, n in counts.items()],
                                   "key long, n_train long, chance double")
    pairs = {(a, b): n for (a, b), n in Counter(zip(text, text[1:])).items() if n >= 5}
    codes = {(a, b): (keys[a] << 32 | keys[b] & 0xFFFFFFFF) & (1 << 64) - 1 for a, b in pairs}
    codes = {pair: code - (code >> 63 << 64) for pair, code in codes.items()}
    states, gains = suffix_tree.word_states(
        spark.createDataFrame([(codes[p], n) for p, n in pairs.items()], "key long, n long"), table_)
    shift = {r.half: r["shift"] for r in states.collect()}
    gain = {r.key: r.gain for r in gains.collect()}
    assert len(shift) > 50 and gain
    for before in counts:
        change = shift.get(keys[before] & 0xFFFFFFFF, 0)
        chances = [math.log10(n / (len(text) + 50)) + change + gain.get(codes.get((before, w)), 0) for w, n in counts.items()]
        assert sum(10 ** c for c in chances) + unseen * 10 ** change == pytest.approx(1)


def plain_spelling(words):
    """log10 chance of spelling a word, by a suffix tree of dictionaries over the letters of ``words``."""
    def framed(word):
        return b" " + (word if word == b"\n" else word + b" ")
    seen = defaultdict(Counter)
    for word, n in words.items():
        letters = framed(word)
        for i in range(1, len(letters)):
            for depth in range(min(suffix_tree.DEPTH, i) + 1):
                seen[letters[i - depth:i]][letters[i]] += n
    kept = {}

    def chance(context, letter):
        left = 1.0
        for start in range(len(context) + 1):
            state = kept.get(context[start:])
            if state and letter in state[0]:
                return left * state[0][letter]
            left *= state[1] if state else 1
        return left / 256
    for context in sorted(seen, key=len):
        total = sum(seen[context].values())
        shorter = {b: chance(context[1:], b) if context else 1 / 256 for b in seen[context]}
        told = sum(n / total * math.log2(n / total / shorter[b]) for b, n in seen[context].items())
        if told >= suffix_tree.DIVERGENCE or not context:
            weight = total + suffix_tree.SMOOTHING
            kept[context] = ({b: (n + suffix_tree.SMOOTHING * shorter[b]) / weight for b, n in seen[context].items()},
                             suffix_tree.SMOOTHING / weight)
    return lambda word: sum(math.log10(chance(framed(word)[max(0, i - suffix_tree.DEPTH):i], framed(word)[i]))
                            for i in range(1, len(framed(word))))


def plain_scores(rows):
    """Score of each (id, text), by plain counting."""
    texts = [(i, (t or "").encode().lower().split() + [b"\n"]) for i, t in rows]
    train = [t for i, t in texts if i is None or zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in train for w in t)
    total, distinct, spell = sum(counts.values()), len(counts), plain_spelling(counts)
    own = {w: (counts[w] + distinct * 10 ** spell(w)) / (total + distinct) for _, t in texts for w in t}
    pairs = Counter(p for t in train for p in zip([b"\n"] + t, t))
    follow = defaultdict(dict)
    for (a, b), n in pairs.items():
        if n >= suffix_tree.LEAST_PAIR:
            follow[a][b] = n / (counts[a] + suffix_tree.SMOOTHING)
    states = {}
    for a, after in follow.items():
        left, rest = 1 - sum(after.values()), 1 - sum(own[b] for b in after)
        if sum(s * math.log2(s / own[b]) for b, s in after.items()) + left * math.log2(left / rest) >= suffix_tree.DIVERGENCE:
            states[a] = (after, left / rest)

    def chance(a, b):
        after, other = states.get(a, ({}, 1))
        return after.get(b, other * own[b])
    longer = defaultdict(dict)
    for (a, b, c), n in Counter(p for t in train for p in zip([b"\n"] + t, t, t[1:])).items():
        if n >= suffix_tree.LEAST_PAIR:
            longer[a, b][c] = (n + suffix_tree.SMOOTHING * chance(b, c)) / (pairs[a, b] + suffix_tree.SMOOTHING)
    for (a, b), after in longer.items():
        left, rest = 1 - sum(after.values()), 1 - sum(chance(b, c) for c in after)
        if sum(s * math.log2(s / chance(b, c)) for c, s in after.items()) + left * math.log2(left / rest) >= suffix_tree.DIVERGENCE:
            states[a, b] = (after, left / rest)

    def longest(a, b, c):
        after, other = states.get((a, b), ({}, 1))
        return after.get(c, other * chance(b, c))
    return [(i, math.log10(chance(b"\n", t[0])) + sum(math.log10(longest(*p)) for p in zip([b"\n"] + t, t, t[1:])))
            for i, t in texts], states


@pytest.mark.parametrize("block, frequent", [(4_000_000, 1e-6), (700, 0.01)])
def test_scores_equal_a_plain_suffix_tree(odd_rows, spark, monkeypatch, block, frequent):
    # Phrases made up for the test give some words followers of their own.
    rng = random.Random(6)
    phrases = [sentence(rng, 3) for _ in range(12)]
    rows = odd_rows + [(300 + i, " ".join(rng.choice(phrases) for _ in range(30)), "s") for i in range(40)]
    monkeypatch.setattr(suffix_tree, "TREE_BLOCK", block)
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", frequent)
    want, states = plain_scores([(i, t) for i, t, _ in rows])
    assert len([s for s in states if isinstance(s, bytes)]) > 20 and len([s for s in states if isinstance(s, tuple)]) > 20
    got = sorted(((r.doc_id, r.score) for r in suffix_tree.score(table(spark, rows)).collect()), key=str)
    want.sort(key=str)
    assert [i for i, _ in got] == [i for i, _ in want]
    assert sorted(s for _, s in got) == pytest.approx(sorted(s for _, s in want), rel=1e-6)


def test_word_order_tells_held_out_texts_apart(spark):
    # Made-up texts in which each word has two possible followers.
    rng = random.Random(4)
    names = list(dict.fromkeys(sentence(rng, 60).split()))
    follow = {w: rng.sample(names, 2) for w in names}

    def text():
        words = [rng.choice(names)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return words
    rows = [(i, " ".join(text()), "s") for i in range(300)]
    held = [i for i in range(300, 400) if zlib.crc32(str(i).encode()) % 10 == 0]
    mixed = [i for i in range(400, 500) if zlib.crc32(str(i).encode()) % 10 == 0]
    rows += [(i, " ".join(text()), "s") for i in held] + [(i, " ".join(rng.sample(text(), 60)), "s") for i in mixed]
    got = {r.doc_id: r for r in suffix_tree.score(table(spark, rows)).collect()}
    assert all(got[i].score > got[i].base_score + 30 for i in held)
    assert max(got[i].score for i in mixed) < min(got[i].score for i in held)


def test_the_word_before_the_last_tells_what_follows(spark):
    # Made-up texts in which each middle word has two followers, told apart only by the word before it.
    rng = random.Random(8)
    names = list(dict.fromkeys(sentence(rng, 90).split()))[:30]
    first, middle, last = names[:10], names[10:20], names[20:]

    def text(shift):
        picks = [(rng.randrange(2), rng.randrange(10)) for _ in range(20)]
        return " ".join(f"{first[side]} {middle[i]} {last[(i + (side + shift) % 2) % 10]}" for side, i in picks)
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 10 == 0]
    rows = [(i, text(i in held[::2]), "s") for i in range(600)]
    got = {r.doc_id: r.score for r in suffix_tree.score(table(spark, rows)).collect()}
    assert min(got[i] for i in held[1::2]) > max(got[i] for i in held[::2]) + 10


def test_texts_are_split_by_columns_as_by_single_words():
    texts = [" The the\tTHE\x0bcat\x1fÄ\u00a0b \n", "", None, "\r\n ", "cat", "a" * 5000 + "  Z"]
    words, at, sizes = suffix_tree.split_words(pa.array(["left out"] + texts)[1:])
    plain = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    assert [words[int(i)].as_py().encode() for i in at] == [w for text in plain for w in text]
    assert list(sizes) == list(map(len, plain))
    keys, n = suffix_tree.totals(np.array([5, -1, 5, 7, 5, -1]))
    assert list(zip(keys, n)) == [(-1, 2), (5, 3), (7, 1)]
    assert [len(part) for part in suffix_tree.totals(np.zeros(0, np.int64))] == [0, 0]


def test_keys_of_texts_are_counted_once_for_each_text():
    rng = np.random.default_rng(7)
    texts, keys = rng.integers(0, 5, 400).astype(np.uint8), rng.integers(-9, 9, 400)
    text, key, n = suffix_tree.distinct_keys(texts, keys)
    assert list(zip(zip(text, key), n)) == sorted(Counter(zip(texts, keys)).items())
    assert [len(part) for part in suffix_tree.distinct_keys(texts[:0], keys[:0])] == [0, 0, 0]
