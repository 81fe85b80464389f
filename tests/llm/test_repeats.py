"""Runs of repeated words against a search of all periods."""

import random

from tests.llm.conftest import table
from tests.llm.plain import runs_of
from tillroll.llm import repeats


def looped_words(rng):
    """Random words, mostly with a tail that repeats and sometimes one wrong word in it."""
    n, kinds = rng.choice([0, 5, 30, 60, 150]), rng.choice([1, 2, 3, 8, 100])
    words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    if n and rng.random() < 0.7:
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(3, 10)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        if rng.random() < 0.3:
            words[rng.randrange(n)] = "x"
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(4)
    for _ in range(300):
        texts = [looped_words(rng) for _ in range(rng.randint(0, 6))]
        found, owner = repeats.all_runs([[w.encode() for w in t] for t in texts])
        assert [[tuple(r) for r in found[owner == i].tolist()] for i in range(len(texts))] == list(map(runs_of, texts))


def test_texts_lose_their_repeats(spark, odd_docs, odd_rows, no_docs):
    assert repeats.find_runs(no_docs).count() == 0
    got = repeats.find_runs(odd_docs).collect()
    assert len(got) == len(odd_rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[200].runs == by_id[201].runs == [] and by_id[200].text == by_id[202].text == ""
    assert [tuple(r) for r in by_id[207].runs] == [(0, 120, 1)] and by_id[207].text == "go"
    lead = " ".join(f"n{i}" for i in range(50))
    line = "all rights are reserved by the owner"
    kept = repeats.find_runs(table(spark, [(1, f"{lead}\n" + f"{line}\n" * 5 + "end", None)])).first()
    assert kept.text == f"{lead} {line} end" and [tuple(r) for r in kept.runs] == [(50, 35, 7)]


def test_a_million_repeated_words_take_seconds():
    words = [b"%d" % (i % 7777) for i in range(1_000_000)]
    found, _ = repeats.all_runs([words])
    assert found.tolist() == [[0, 1_000_000, 7777]]
