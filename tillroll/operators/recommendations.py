"""Product recommendations from implicit purchase feedback, with Spark's ALS.

Each (customer, product) pair that was bought gets a confidence that grows with
the units bought; alternating least squares factorises that sparse matrix into
customer and product factors.  Products with similar factors are kept together
in cells, and a customer is scored only against cells that can hold one of the
best products, so neither table is ever held whole by one task.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.operators.common import stored
from tillroll.operators.ranking import global_rank

_INT_MAX = (1 << 31) - 1
CELL = 512              # products with similar factors that are scored together
CUT_SAMPLE = 100_000    # products from which the borders between cells are taken
STRONG = 64             # products with the largest factors on each axis that give a first score to beat
SEARCHES = 20_000       # users that search one copy of a cell


def purchase_strength(fact: DataFrame) -> DataFrame:
    """One row per bought (user, product) pair: units bought and distinct carts.

    Lines without a user or product, or with no positive quantity, carry no
    preference and are left out.  ALS keys factors by 32-bit ids, so ids
    outside that range are refused rather than silently wrapped.
    """
    lines = fact.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                       & (F.col("quantity") > 0))
    out_of_range = ((F.col("user_id") < 0) | (F.col("user_id") > _INT_MAX)
                    | (F.col("product_id") < 0) | (F.col("product_id") > _INT_MAX))
    checked = lines.select(
        F.when(out_of_range, F.raise_error(F.lit("user or product id does not fit 32 bits")))
         .otherwise(F.col("user_id")).cast("int").alias("user"),
        F.col("product_id").cast("int").alias("item"), "quantity", "cart_id")
    return checked.groupBy("user", "item").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("cart_id").alias("n_carts"),
        F.log1p(F.sum("quantity").cast("double")).alias("strength"))


def fit_recommender(strength: DataFrame, rank: int = 16, max_iter: int = 10,
                    reg_param: float = 0.05, alpha: float = 10.0, seed: int = 11,
                    blocks: int | None = None) -> ALSModel:
    """Fit implicit-feedback ALS on the purchase strengths.

    ``alpha`` scales how much more a stronger purchase counts than an unseen
    pair.  ``blocks`` sets how many user and item blocks the factors are
    split into (Spark's default otherwise); the solver checkpoints its
    lineage to the session's checkpoint folder every few iterations.
    """
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, seed=seed,
              nonnegative=True, coldStartStrategy="drop", checkpointInterval=5)
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(strength)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float32).reshape(len(column), -1)


def _points(ids: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Factors with a last column that tells products with equal factors apart."""
    return np.column_stack([factors, (ids.astype(np.int64) * 2654435761 % (1 << 32) / (1 << 32)).astype(np.float32)])


def _cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and places of the cuts that halve the points ``depth`` times; cuts 2n and 2n + 1 follow cut n."""
    axes, places = np.full(1 << depth, -1), np.full(1 << depth, 0.5, np.float32)
    parts = {1: points}
    for n in range(1, 1 << depth):
        part = parts.pop(n)
        if len(part):
            axis = int(part[:, :-1].var(axis=0).argmax())
            if abs((part[:, axis] > np.median(part[:, axis])).mean() - 0.5) > 0.25:
                axis = -1
            axes[n], places[n] = axis, np.median(part[:, axis])
        above = part[:, axes[n]] > places[n]
        parts[2 * n], parts[2 * n + 1] = part[~above], part[above]
    return axes, places


def product_cells(items: DataFrame) -> DataFrame:
    """``items`` with ``cell``: products with similar factors share one, about ``CELL`` in each.

    The borders come from a bounded sample of the products.  They decide only how
    much work is spared, never what is found.
    """
    n = items.count()
    depth = max(0, ceil(log2(max(n, 1) / CELL)))
    sample = items.sample(min(1.0, CUT_SAMPLE / max(n, 1)), 1).toArrow()
    axes, places = _cuts(_points(np.asarray(sample["id"]), _matrix(sample["features"].combine_chunks())), depth) if depth else (None, None)

    def run(batches):
        for batch in batches:
            cell = np.ones(batch.num_rows, np.int64)
            points = _points(np.asarray(batch.column(0)), _matrix(batch.column(1))) if depth and batch.num_rows else None
            for _ in range(depth if batch.num_rows else 0):
                cell = 2 * cell + (points[np.arange(len(cell)), axes[cell]] > places[cell])
            yield pa.record_batch([*batch.columns, pa.array(cell)], names=["id", "features", "cell"])
    return items.select("id", "features").mapInArrow(run, "id int, features array<float>, cell long")


def best_products(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user, rank, item, score): the ``k`` products with the highest dot product for each user, exactly.

    Both tables hold (id, features).  No product of a cell scores above the cell's
    bound, the score of its largest (for negative user factors its smallest)
    factors.  A few products with the largest factors of all give each user a score
    that the ``k`` best reach; only cells whose bound reaches it are searched.
    """
    items = stored(product_cells(items), "product-cells")
    axes = [F.col("features")[i] for i in range(len(items.first()["features"]))]
    boxes = items.groupBy("cell").agg(F.array(*map(F.min, axes)).alias("low"), F.array(*map(F.max, axes)).alias("high")).toArrow()
    cells, low, high = np.asarray(boxes["cell"]), _matrix(boxes["low"].combine_chunks()), _matrix(boxes["high"].combine_chunks())
    strong = reduce(DataFrame.union, [items.select("id", "features").orderBy(axis.desc()).limit(max(STRONG, k)) for axis in axes])
    strong = _matrix(strong.dropDuplicates(["id"]).toArrow()["features"].combine_chunks())

    def searches(batches):
        """For slices of users: the slice, and the row, cell and floor of each search."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                factors = _matrix(part.column(1))
                scores, slack = factors @ strong.T, 1e-5 * np.abs(factors) @ np.maximum(-low, high).max(axis=0)     # room for rounding
                floor = np.partition(scores, -k, axis=1)[:, -k] - slack if len(strong) >= k else np.full(len(factors), -np.inf, np.float32)
                bound = np.maximum(factors, 0) @ high.T + np.minimum(factors, 0) @ low.T
                row, at = np.nonzero(bound + slack[:, None] >= floor[:, None])
                yield part, row, cells[at], floor[row].astype(np.float32)

    def count(batches):
        total = Counter()
        for _, _, cell, _ in searches(batches):
            total.update(cell.tolist())
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], names=["cell", "n"])
    users = users.select("id", "features")
    # A cell that many users search is copied, so that no task gets more than its share of them.
    copies = users.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.ceil(F.sum("n") / SEARCHES).alias("copies")).toArrow()
    spread = dict(zip(copies["cell"].to_pylist(), copies["copies"].to_pylist()))

    def send(batches):
        for part, row, cell, floor in searches(batches):
            copy = np.asarray(part.column(0))[row] % np.fromiter(map(spread.__getitem__, cell.tolist()), np.int64, len(cell))
            yield pa.record_batch([pa.array(cell), pa.array(copy), *part.take(pa.array(row)).columns, pa.array(floor)],
                                  names=["cell", "copy", "user", "features", "floor"])

    def search(users: pa.Table, items: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        for part in users.to_batches(1000):
            ids, factors = np.asarray(items["id"]), _matrix(items["features"].combine_chunks())
            scores = _matrix(part.column("features")) @ factors.T
            best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            score = np.take_along_axis(scores, best, 1)
            row, at = np.nonzero(score >= np.asarray(part.column("floor"))[:, None])
            found.append((np.asarray(part.column("user"))[row], ids[best[row, at]], score[row, at]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["user", "item", "score"])
    copied = items.join(items.sparkSession.createDataFrame(copies), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "id", "features")
    found = (users.mapInArrow(send, "cell long, copy long, user int, features array<float>, floor float").groupBy("cell", "copy")
             .cogroup(copied.groupBy("cell", "copy"))
             .applyInArrow(lambda users, items: search(users, items), "user int, item int, score float"))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def recommend(model: ALSModel, strength: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored products for every customer the model knows.

    Scores are dot products of the factors, ranked 1 (best) to ``k``.  Every
    product is a candidate, including ones already bought; ``already_bought``
    tells them apart so a caller can choose repeat or new suggestions.
    """
    ranked = best_products(stored(model.userFactors, "user-factors"), stored(model.itemFactors, "product-factors"), k).select(
        F.col("user").cast("bigint").alias("user_id"), "rank",
        F.col("item").cast("bigint").alias("product_id"), F.col("score").cast("double").alias("score"))
    bought = strength.select(F.col("user").cast("bigint").alias("user_id"),
                             F.col("item").cast("bigint").alias("product_id"),
                             F.lit(True).alias("_bought"))
    return ranked.join(bought, ["user_id", "product_id"], "left").select(
        "user_id", "rank", "product_id", "score",
        F.coalesce("_bought", F.lit(False)).alias("already_bought"))


def product_recommendations(fact: DataFrame, k: int = 10, **als_params) -> DataFrame:
    """Top-``k`` product suggestions for every buying customer.

    The factor model takes 32-bit ids only, so customers and products are
    numbered densely first and their own ids put back at the end.
    """
    users, products = (numbered(fact, key) for key in ("user_id", "product_id"))
    lines = (fact.join(users, "user_id").join(products, "product_id")
                 .select(F.col("user_id_number").alias("user_id"), F.col("product_id_number").alias("product_id"),
                         "quantity", "cart_id"))
    strength = purchase_strength(lines).checkpoint()
    found = recommend(fit_recommender(strength, **als_params), strength, k)
    return (found.withColumnsRenamed({"user_id": "user_id_number", "product_id": "product_id_number"})
                 .join(users, "user_id_number").join(products, "product_id_number")
                 .select("user_id", "rank", "product_id", "score", "already_bought"))


def numbered(fact: DataFrame, key: str) -> DataFrame:
    """Every non-null value of ``key`` with its dense number from 1."""
    values = fact.where(F.col(key).isNotNull()).select(key).distinct()
    return global_rank(values, [F.col(key)], f"{key}_number")
