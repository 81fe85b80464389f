"""Merkle trees against plain ones, over several blocks and sources."""

import random

import pytest

from tests.llm.conftest import table
from tests.llm.plain import climb, digest, leaf
from tillroll.llm import merkle


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_roots_proofs_and_received_copies(spark, levels):
    # Made-up rows: one large source, many small ones, null and repeated ids, null and empty texts.
    rng = random.Random(levels)
    rows = [(i, f"text {i}", "big") for i in range(40)] + [(i, "", f"s{i % 9}") for i in range(100, 123)]
    rows += [(None, None, None), (7, "again", "big"), (7, "again", "big"), (500, "é\n日本", ""), (501, None, None)]
    rng.shuffle(rows)
    docs = table(spark, rows).selectExpr("*", "CASE WHEN doc_id % 2 = 0 THEN concat(text, '!') ELSE text END AS copy")
    got = merkle.manifest(docs, received={"text": "copy"}, levels=levels).collect()
    sources = {}
    for i, text, source in rows:
        sources.setdefault(source, []).append((i, source, None, None, text))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(sources[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names]
    trees = [climb([leaf(r) for r in m]) for m in members]
    root, tops = climb([t[0] for t in trees])
    want = []
    for rows_of, (subroot, paths), top in zip(members, trees, tops):
        for place, (row, path) in enumerate(zip(rows_of, paths)):
            changed = row[0] is not None and row[0] % 2 == 0 and row[4] is not None
            node = leaf((*row[:4], row[4] + "!")) if changed else leaf(row)
            for before, after in path + top:
                node = digest(*before, node, *after)
            assert (node == root) != changed
            want.append((row[0], place, leaf(row), subroot, root, [s for b, a in path + top for s in b + a], node))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_and_single_tables(spark, no_docs):
    assert merkle.manifest(no_docs).count() == 0
    only = merkle.manifest(table(spark, [(1, "a", "s")])).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == []
