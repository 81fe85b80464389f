"""Quality rules, boilerplate lines, near-duplicates and leaks against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import sentence, table
from tillroll.llm import boosting, decontaminate, line_dedup, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def test_statistics_equal_a_plain_count(odd_docs, odd_rows):
    model = boosting.fit(np.zeros((0, 11)), np.zeros(0), np.zeros(11))
    got = quality.judge(odd_docs, model).collect()
    assert len(got) == len(odd_rows)
    want = Counter((i, *plain_counts(t)) for i, t, _ in odd_rows)
    assert Counter((r.doc_id, *(r[c] for c in quality.BASE)) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_trees_learn_and_obey_their_constraints():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] < 0.6) & (rows[:, 1] > 0.3)).astype(int)
    model = boosting.fit(rows, labels, np.array([-1, 0, 0]))
    fresh = rng.random((1000, 3))
    assert ((model.margin(fresh) > 0) == ((fresh[:, 0] < 0.6) & (fresh[:, 1] > 0.3))).mean() > 0.97
    grid = np.repeat(fresh[:50], 40, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(model.margin(grid).reshape(50, 40), axis=1) <= 1e-9).all()


def test_quality_trees_drop_junk_and_keep_good_texts(spark):
    # Junk made up for the test: symbols behind every word.
    rng = random.Random(8)
    rows = [(i, sentence(rng, 90) if i % 3 else re.sub(" ", "%%% ", sentence(rng, 90)), "s") for i in range(400)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    kept = quality.keep_good(docs, quality.train(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 3}


def test_boilerplate_goes_and_content_stays(spark):
    rng = random.Random(1)
    pages = [(i, f"Menu home\n\n{sentence(rng)}\n  Menu home  \n{sentence(rng)}", f"s{i % 2}") for i in range(40)]
    copies = [(100 + i, "same first line\nsame second line", "s0") for i in range(10)]
    other = [(200, "Menu home\nx", "s2"), (201, None, "s0"), (202, "", None)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(table(spark, pages + copies + other), report=True).collect()}
    for i, text, _ in pages:
        lines = text.split("\n")
        assert got[i].text == "\n".join([lines[1], lines[2], lines[4]]) and got[i].n_dropped == 2
    assert {(r["__site"], r.key, r.score) for r in got.values()} == {("y", "z", "x")}      # columns of the input stay
    assert {got[i].text for i, *_ in copies} == {"same first line\nsame second line"}
    assert [got[i].text for i in (200, 201, 202)] == ["Menu home\nx", None, ""]


def test_short_pages_between_header_and_footer_are_cleaned(spark):
    rng = random.Random(2)
    header, footer, article = sentence(rng, 20), sentence(rng, 20), sentence(rng, 30)
    pages = [(i, f"{header}\n{sentence(rng, 3)}\n{footer}", "s") for i in range(20)]
    copies = [(100 + i, f"{header}\n{article}\n{footer}", "s") for i in range(20)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table(spark, pages + copies)).collect()}
    assert got == {i: t.split("\n")[1] for i, t, _ in pages + copies}


def plain_print(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, distance=4):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None)
            for i in range(len(ids))]


def test_near_duplicates_equal_all_pairs(odd_docs, odd_rows):
    prints, ids = [plain_print(t) for _, t, _ in odd_rows], [i for i, *_ in odd_rows]
    want = Counter(zip(ids, (f"{p:016x}" for p in prints), plain_components(prints, ids)))
    assert Counter(map(tuple, simhash.near_duplicates(odd_docs).collect())) == want


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for start in prints[:8]:    # chains and dense groups
        for _ in range(30):
            start ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5)))
            prints.append(start)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, least long")
    links = simhash.near_links(nodes.select("fingerprint"))
    from tillroll.operators.components import smallest_reachable
    got = {r.node: r.least for r in smallest_reachable(nodes.selectExpr("fingerprint as node", "least"), links).collect()}
    assert [got[p] for p in signed] == plain_components(prints, list(range(len(prints))))


def test_a_large_ball_is_split_without_losing_links(monkeypatch):
    rng = random.Random(6)
    base = rng.getrandbits(64)
    points = np.array(sorted({base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}), np.uint64)
    monkeypatch.setattr(simhash, "TASK_VARIANTS", 5_000)
    pairs = np.concatenate(list(simhash._meetings(points, np.arange(len(points)), np.full(len(points), 2), 64)))
    reached, before = {0}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {int(x) for a, b in pairs for x in (a, b) if a in reached or b in reached}
    assert len(reached) == len(points)


def test_one_document_of_each_group_stays(odd_docs, odd_rows):
    prints, ids = [plain_print(t) for _, t, _ in odd_rows], [i for i, *_ in odd_rows]
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(prints, ids)))


def test_different_texts_with_one_id_or_none_all_stay(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 80) for _ in range(12)]
    rows = [(None if i < 6 else 7, t, "s") for i, t in enumerate(texts)]
    kept = simhash.keep_one_of_each(table(spark, rows + rows[3:9]))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("change", ["none", "case", "edits", "part"])
def test_leaked_passages_are_found(spark, change):
    rng = random.Random(change)
    items = [(i, sentence(rng, 30)) for i in range(12)] + [(99, "too short"), (98, None)]
    rows = []
    for i, text in items[:12]:
        if change == "case":
            text = text.upper().replace(" ", " , ")
        elif change == "edits":
            letters = list(text)
            for at in range(10, len(letters), 45):
                letters[at] = rng.choice(["", "#", letters[at] + "q"])
            text = "".join(letters)
        elif change == "part":
            text = text[:160]
        rows += [(i, sentence(rng, 200) + "\n" + text + "\n" + sentence(rng, 50), "s"), (100 + i, sentence(rng, 250), "s")]
    rows += [(300, None, "s"), (301, "", "s"), (302, "short", "s")]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)}
    assert len(found) == 12
    clean = decontaminate.without_leaks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, *_ in rows} - set(range(12))


def holds_passage(item, text):
    """Whether a stretch of 30 letters or more of the item is in the text with one edit for each 20 letters at most."""
    for start in range(len(item) - 29):
        row = np.zeros(len(text) + 1, int)
        for length, letter in enumerate(item[start:], 1):
            step = np.minimum(row[:-1] + (text != letter), row[1:] + 1)
            row = np.minimum.accumulate(np.append(length, step) - np.arange(len(row))) + np.arange(len(row))
            if length >= 30 and row.min() <= length // 20:
                return True
    return False


def test_passages_found_equal_the_full_table():
    rng, seen = random.Random(9), Counter()
    for _ in range(400):
        item = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(30, 90)))
        a = rng.randint(0, len(item) - 28)
        part = list(item[a:a + rng.randint(28, 70)])
        for _ in range(rng.randint(0, len(part) // 12)):
            at = rng.randrange(len(part))
            part[at] = rng.choice(["", "x", part[at] + "x"])
        text = "".join(rng.choice("stuvw") for _ in range(rng.choice([0, 20]))) + "".join(part) + "tu" * rng.choice([0, 9])
        want = holds_passage(np.frombuffer(item.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8))
        known = decontaminate.index_passages([b"another item altogether, of some length", item.encode(), b"", b"and one more"])
        found = decontaminate.find([b"clean", text.encode(), b""], known)
        assert set(zip(found[0].tolist(), found[1].tolist())) == ({(1, 1)} if want else set())
        seen[want] += 1
    assert min(seen.values()) > 50


@pytest.mark.parametrize("size", [40, 60, 80, 99, 149])
def test_excerpts_from_anywhere_in_an_item_are_found(size):
    rng = random.Random(size)
    items = [sentence(rng, 40)[:200].encode() for _ in range(40)]
    known = decontaminate.index_passages(items)
    texts = [f"{sentence(rng)} {t[(a := rng.randint(0, 200 - size)):a + size].decode()} {sentence(rng)}".encode() for t in items]
    found = decontaminate.find(texts, known)
    assert {(i, i) for i in range(40)} <= set(zip(found[0].tolist(), found[1].tolist()))


def test_boilerplate_equals_a_plain_count_of_pages(spark):
    # Pages made up of few different lines, so that shares fall on both sides of the limit.
    rng = random.Random(12)
    names = [sentence(rng, 4) for _ in range(60)]
    rows = [(i, "\n".join(names[min(int(rng.expovariate(0.08)), 59)] for _ in range(rng.randint(1, 5))), f"s{i % 2}") for i in range(300)]
    pages = {s: {frozenset(t.split("\n")) for _, t, h in rows if h == s} for s in ("s0", "s1")}
    often = {s: {line for line, n in Counter(line for page in found for line in page).items()
                 if n >= line_dedup.MIN_PAGES and n > line_dedup.RATIO * len(found)} for s, found in pages.items()}
    want = {i: "\n".join(line for line in t.split("\n") if line not in often[s]) for i, t, s in rows}
    assert all(0 < len(lines) < 60 for lines in often.values())
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table(spark, rows)).collect()} == want


def test_common_phrases_are_no_leaks_and_an_item_with_two_texts_is_one(spark):
    # Questions made up for the test.
    items = [(1, "Which river has the most dams in the United States of America?"), (1, "Name the river with the most dams of all in America"),
             (2, "What is the capital of Burkina?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, [(1, "They moved to the United States of America in 1990.", "s"), (2, f"{items[0][1]} {items[1][1]}", "s"),
                         (3, "so: what is the capital of Burkina? Well", "s")])
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()) == [(2, 1), (3, 2)]
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()] == [1]


def test_empty_tables(spark, no_docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int, item_id long, text string")
    model = quality.train(no_docs, nothing.select("doc_id", "quality"))
    benchmark = nothing.select("item_id", "text")
    for result in (quality.judge(no_docs, model), quality.keep_good(no_docs, model), line_dedup.drop_boilerplate(no_docs),
                   simhash.near_duplicates(no_docs), simhash.keep_one_of_each(no_docs),
                   decontaminate.leaks(no_docs, benchmark), decontaminate.without_leaks(no_docs, benchmark)):
        assert result.count() == 0
