"""A Merkle tree over a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a source, by id, form a tree in which up to
``FAN`` neighbours are hashed into a parent; the sources' roots form one more
tree of the same kind.  A parent keeps a copy of its hash state from before each
child, so that another version of a child is followed up to the root from that
state on, with the siblings to its right only.

The trees are built in blocks of whole subtrees: each task turns a few thousand
neighbours into one digest, and the digests of the blocks are the leaves of a
smaller tree.  No source, however large, passes through one task.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.operators.common import stored
from tillroll.operators.ranking import global_rank

FAN = 3
BLOCK_LEVELS = 7        # a task climbs so many levels at once
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"
NODES = "tree string, place long, size long, digest string"


def leaf(values: list[Column]) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while FAN ** levels < size:
        levels += 1
    return levels


class Slots:
    """The hash states of a run of parents from before each child, and what follows the child."""

    def __init__(self, nodes: list[bytes]):
        self.states, self.after, self.parents = [], [], []
        for first in range(0, len(nodes), FAN):
            run, state = nodes[first:first + FAN], hashlib.sha256()
            for number, child in enumerate(run, 1):
                self.states.append(state.copy())
                self.after.append(b"".join(run[number:]))
                state.update(child)
            self.parents.append(state.hexdigest().encode())


def resume(state, digest: bytes, after: bytes) -> bytes:
    """The parent's digest if the child that ``state`` was kept for had ``digest``."""
    state = state.copy()
    state.update(digest + after)
    return state.hexdigest().encode()


class Block:
    """A subtree over neighbouring nodes."""

    def __init__(self, digests: list[str], levels: int):
        self.nodes, self.slots = [[d.encode() for d in digests]], []
        for _ in range(levels):
            self.slots.append(Slots(self.nodes[-1]))
            self.nodes.append(self.slots[-1].parents)
        self.root = self.nodes[-1][0].decode()

    def path(self, place: int) -> list[tuple[bytes, bytes]]:
        """The siblings before and after a node and after each node above it, from the bottom up."""
        found = []
        for nodes, slots in zip(self.nodes, self.slots):
            found.append((b"".join(nodes[place - place % FAN:place]), slots.after[place]))
            place //= FAN
        return found

    def fold(self, place: int, digest: bytes) -> bytes:
        """The block's root if the node at ``place`` had ``digest``."""
        for slots in self.slots:
            digest, place = resume(slots.states[place], digest, slots.after[place]), place // FAN
        return digest


def _block(table: pa.Table, levels: int) -> Block:
    return Block(table["digest"].to_pylist(), min(levels, height(table["size"][0].as_py())))


def _grouped(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.expr(f"place div {FAN ** levels}")).groupBy("tree", "block")


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of each block of neighbouring nodes, as a node of the tree above."""
    def build(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        size = -(-table["size"][0].as_py() // FAN ** levels)
        return pa.table({"tree": pa.array([keys[0].as_py()], pa.string()), "place": pa.array([keys[1].as_py()], pa.int64()),
                         "size": pa.array([size], pa.int64()), "digest": pa.array([_block(table.sort_by("place"), levels).root], pa.string())})
    return _grouped(nodes.select("tree", "place", "size", "digest"), levels).applyInArrow(build, NODES)


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, path, root): the siblings on each node's way to the root of its tree.

    Large trees are climbed block by block, so that the number of steps is the
    height of the tallest divided by that of a block.
    """
    schema = f"tree string, place long, path {PATH}, root string"
    siblings = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def walk(table: pa.Table, upper: pa.Table | None) -> pa.Table:
        table = table.sort_by("place")
        block, size = _block(table, levels), len(table)
        rest = upper["path"][0].as_py() if upper is not None else []
        found = [[{"before": a.decode(), "after": b.decode()} for a, b in block.path(i)] + rest for i in range(size)]
        root = upper["root"][0].as_py() if upper is not None else block.root
        return pa.table({"tree": table["tree"], "place": table["place"], "path": pa.array(found, siblings),
                         "root": pa.array([root] * size, pa.string())})
    if (nodes.agg(F.max("size")).first()[0] or 0) <= FAN ** levels:
        return _grouped(nodes, levels).applyInArrow(lambda table: walk(table, None), schema)
    above = paths(stored(block_roots(nodes, levels), "tree-blocks"), levels).withColumnRenamed("place", "block")
    return _grouped(nodes, levels).cogroup(above.groupBy("tree", "block")).applyInArrow(walk, schema)


def placed_leaves(docs: DataFrame, fields: tuple[str, ...], received: dict[str, str], tree: str, order: str) -> DataFrame:
    """Every row's leaf with its place in its tree and the tree's size; no text is shuffled."""
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                         F.col(order).alias("key"), leaf([F.col(f) for f in fields]).alias("digest"),
                         leaf([F.col(received.get(f, f)) for f in fields]).alias("received"))
    ranked = global_rank(leaves, [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest"), F.col("received")])
    trees = stored(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size")), "trees")
    # Stored, so that the blocks are dealt out anew and not by the tree they were joined on.
    return stored(ranked.join(trees, "tree").select("tree", "key", "digest", "received", "size",
                                                    (F.col("rank") - F.col("first")).alias("place")), "leaves")


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, received: dict[str, str] | None = None,
             tree: str = "source", order: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """(key, place, leaf, subroot, root, proof, folded_root) for every row of ``docs``.

    ``key`` is the row's ``order`` column and ``place`` its place among the leaves of
    its source, ``subroot`` the root over these and ``root`` that over all sources.
    ``proof`` lists the siblings from the leaf up to the root, left to right.
    ``received`` names columns that hold a received copy of some fields;
    ``folded_root`` is the root that this copy leads to, equal to ``root`` only if
    nothing was changed.

    Null values, sources and ids are kept apart from empty ones, and nulls come
    first; rows that are equal in all fields have leaves of their own.  An empty
    table has no root and gives no rows.  A task climbs ``levels`` levels at once.
    """
    leaves = placed_leaves(docs, fields, received or {}, tree, order)
    blocks = stored(paths(stored(block_roots(leaves, levels), "leaf-blocks"), levels), "leaf-block-paths")
    subroots = blocks.filter("place = 0").select("tree", F.col("root").alias("digest"))
    subroots = stored(global_rank(subroots, [F.col("tree")]), "subroots")
    top = paths(subroots.select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("place"),
                                F.lit(subroots.count()).cast("long").alias("size"), "digest"), levels)
    top = top.select((F.col("place") + 1).alias("rank"), F.col("path").alias("top_path"), F.col("root").alias("top_root"))
    upper = stored(blocks.join(subroots.join(top, "rank").select("tree", "top_path", "top_root"), "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "top_path").alias("path"), F.col("root").alias("subroot"),
        F.col("top_root").alias("root")), "upper-paths")
    key_type = to_arrow_type(docs.schema[order].dataType)

    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block, size = _block(table, levels), len(table)
        steps = [(s["before"], s["after"]) for s in upper["path"][0].as_py()]
        kept = [(hashlib.sha256(a.encode()), b.encode()) for a, b in steps]
        rest = [x for pair in steps for x in pair]
        folded, proofs = [], []
        for place, digest in enumerate(table["received"].to_pylist()):
            node = block.fold(place, digest.encode())
            for state, after in kept:
                node = resume(state, node, after)
            folded.append(node.decode())
            joined = b"".join(chain.from_iterable(block.path(place))).decode() + "".join(rest)
            proofs.append([joined[i:i + 64] for i in range(0, len(joined), 64)])
        return pa.table({"key": table["key"].cast(key_type), "place": table["place"], "leaf": table["digest"],
                         "subroot": pa.array([upper["subroot"][0].as_py()] * size, pa.string()),
                         "root": pa.array([upper["root"][0].as_py()] * size, pa.string()),
                         "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": pa.array(folded, pa.string())})
    return _grouped(leaves, levels).cogroup(upper.groupBy("tree", "block")).applyInArrow(
        prove, f"key {docs.schema[order].dataType.simpleString()}, place long, leaf string, subroot string, root string, "
               "proof array<string>, folded_root string")
