"""Near-duplicate documents by SimHash: all fingerprints within a few differing bits.

Two fingerprints at distance ``r`` or less share a point that lies within ``r/2``
bits of both.  Every distinct fingerprint therefore emits its ball of variants;
those that meet in a variant are near.  The variants are dealt out by their
leading bits: a fingerprint is sent once to each prefix its ball touches, and
the rest of the ball is spread out inside the task, so that the shuffle carries
tens of rows for a fingerprint and not thousands.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_blocks, raw_texts
from tillroll.operators.common import stored
from tillroll.operators.components import smallest_reachable

BITS = 64
HASH_SEED = 42
TASK_VARIANTS = 2_000_000
KEY, TEXT_KEY, NO_ID = "__kept_doc_id", "__kept_text", -(1 << 63)


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text, lower-cased in A-Z; 0 without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """One row (doc_id, hash of the text, fingerprint as a signed long) per document row."""
    def work(block):
        found = [fingerprint(t, shingle) for t in raw_texts(block.column(2))]
        return pa.record_batch([block.column(0), block.column(1), pa.array(np.array(found, np.uint64).view(np.int64))],
                               names=["doc_id", TEXT_KEY, "fingerprint"])
    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias(TEXT_KEY), "text"), work,
                      f"doc_id long, {TEXT_KEY} long, fingerprint long")


def flips(bits: int, most: int) -> np.ndarray:
    """Masks over the lowest ``bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _meetings(points: np.ndarray, owners: np.ndarray, spare: np.ndarray, bits: int):
    """Pairs (owner, smallest owner) of those whose balls share a point.

    ``spare`` says how many of the lowest ``bits`` bits each point may still
    flip.  A set whose balls are too large for one array is split by its next
    bit, where a point may also cross to the other half for one of its flips.
    """
    ball = np.array([len(flips(bits, n)) for n in range(int(spare.max()) + 1)]) if len(spare) else np.zeros(1)
    if len(points) < 2:
        return
    if bits and ball[spare].sum() > TASK_VARIANTS:
        top = np.uint64(1 << (bits - 1))
        for side in (np.uint64(0), top):
            crosses = (points & top) != side
            stays = ~crosses | (spare > 0)
            yield from _meetings(points[stays], owners[stays], (spare - crosses)[stays], bits - 1)
        return
    low = points & np.uint64((1 << bits) - 1)
    variants, owner = [], []
    for n in range(len(ball)):
        chosen = spare == n
        masks = flips(bits, n)
        variants.append((low[chosen][:, None] ^ masks).ravel())
        owner.append(np.repeat(owners[chosen], len(masks)))
    variants, owner = np.concatenate(variants), np.concatenate(owner)
    order = np.argsort(variants)
    variants, owner = variants[order], owner[order]
    same = variants[1:] == variants[:-1]
    if not same.any():
        return
    inside = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    variants, owner = variants[inside], owner[inside]
    heads = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(owner))))
    yield np.unique(np.stack([owner, least], axis=1)[owner != least], axis=0)


def near_links(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all near pairs.

    Fingerprints that meet in one variant are all within ``distance`` of each
    other, so each is linked to the smallest of them only; every link is checked
    bit by bit.  A dense group gives links in proportion to its size.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that two balls of half of it meet")
    half = distance // 2
    count = nodes.count()
    ball = len(flips(BITS, half))
    lead = min(40, max(1, int(np.ceil(np.log2(max(1, count * ball / TASK_VARIANTS)))) + 1))
    masks = [(int(m), int(m).bit_count()) for m in flips(lead, half)]
    sent = (nodes.select("fingerprint", F.explode(F.array(*[
                F.struct(F.lit(m).alias("mask"), F.lit(n).alias("used")) for m, n in masks])).alias("x"))
            .select((F.shiftrightunsigned("fingerprint", BITS - lead).bitwiseXOR(F.col("x.mask"))).alias("prefix"),
                    "fingerprint", (F.lit(half) - F.col("x.used")).cast("int").alias("spare")))

    def meet(table: pa.Table) -> pa.Table:
        prints = np.asarray(table["fingerprint"]).view(np.uint64)
        owners = np.arange(len(prints))
        order = np.argsort(prints)
        prints, spare = prints[order], np.asarray(table["spare"])[order]
        found = [np.zeros((0, 2), np.int64), *_meetings(prints, owners, spare, BITS - lead)]
        pairs = np.unique(np.concatenate(found), axis=0)
        near = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= distance
        ends = prints[pairs[near]].view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return sent.groupBy("prefix").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document row with its ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest ``doc_id`` reachable over links of ``distance``
    or fewer differing bits.  Null and empty texts have fingerprint zero and link
    like any other; repeated rows stay; null ids never name a component unless
    all of its ids are null.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = near_links(nodes, distance)
    groups = smallest_reachable(nodes.select(F.col("fingerprint").alias("node"), "least"), links)
    return (prints.join(groups, prints["fingerprint"] == groups["node"])
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("least").alias("component_id")))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, that of the smallest ``doc_id``.

    Documents without any word carry nothing to compare and go as one group too.
    A row with a null id stays only when its whole group has none.  Different
    groups may share an id: rows are told apart by id and text.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", TEXT_KEY))
    nodes = stored(prints.groupBy("fingerprint").agg(first.alias("least")), "distinct-fingerprints")
    groups = smallest_reachable(nodes.select(F.col("fingerprint").alias("node"), "least"), near_links(nodes, distance))
    kept = groups.select(F.coalesce("least.doc_id", F.lit(NO_ID)).alias(KEY), f"least.{TEXT_KEY}").distinct()
    return (docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
            .withColumn(TEXT_KEY, F.xxhash64("text")).join(kept, [KEY, TEXT_KEY], "left_semi")
            .dropDuplicates([KEY, TEXT_KEY]).drop(KEY, TEXT_KEY))
