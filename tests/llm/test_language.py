"""The language network: slopes against differences, held-out accuracy, odd input."""

import random

import numpy as np

from tests.llm.conftest import SCHEMA
from tillroll.llm import language

# Syllables of two languages made up for the test.
SYLLABLES = {"aa": ["ba", "ko", "ri", "tu", "ne", "sal"], "bb": ["ülk", "sch", "ß", "ein", "zu", "rk"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_slopes_equal_differences():
    rng = np.random.default_rng(2)
    network = language.Network.random(3, rng)
    weights = ["letters", "states", "labels", "bias"]
    for name in weights:
        setattr(network, name, getattr(network, name).astype(float))
    letters, wanted = rng.integers(60, 70, (9, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(network.chances(letters)[:, wanted, np.arange(5)]).mean()
    for name, slope in zip(weights, network.slopes(letters, wanted)):
        weight = getattr(network, name)
        for at in map(tuple, np.argwhere(np.abs(slope) > np.abs(slope).max() / 2)[:5]):
            old = weight[at]
            weight[at] = old + 0.01
            above = loss()
            weight[at] = old - 0.01
            below = loss()
            weight[at] = old
            assert abs((above - below) / 0.02 - slope[at]) < 1e-3 + 0.01 * abs(slope[at])


def test_unseen_texts_and_odd_ones(spark, no_docs):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(2, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, " 12 !\n", "aa"), (903, text(rng, "bb", 30_000), None),
             (None, text(rng, "aa", 9), "aa"), (904, "\U0001f600 " * 50, None), (5, rows[5][1], "bb")]
    docs = spark.createDataFrame([(i, t, lang, None, None, "x", "y", "z") for i, t, lang in rows], SCHEMA).repartition(3)
    got = language.identify(docs, *language.train(docs)).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows[:200] if found[i].held_out]
    assert len(held_out) > 20 and np.mean([a == b for a, b in held_out]) > 0.95
    assert found[903].lang_pred == "bb" and found[None].lang_pred == "aa" and not found[None].held_out
    assert {found[i].lang_pred for i in (900, 901, 902, 904)} == {"und"}
    names, network = language.train(docs.filter("lang is null"))
    assert names == [] and {r.lang_pred for r in language.identify(docs, names, network).collect()} == {"und"}
    assert language.identify(no_docs, *language.train(no_docs)).count() == 0
