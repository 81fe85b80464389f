"""Stock given to order lines, first come first served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.operators.common import stored

BLOCK_CARTS = 1 << 16


def allocate_stock(lines: DataFrame, stock: Column, block: int = BLOCK_CARTS) -> DataFrame:
    """How many units of each order line can be delivered, and how many are missing.

    Lines are served in the order of (cart_src_pos, item_pos), in part where the
    stock runs out.  Null, zero and negative quantities ask for nothing.  Of a
    cart listed several times only the first listing with lines counts; lines
    without a cart id are never taken for copies.  ``stock`` is a column over the
    lines that is equal for all lines of a product.

    A best seller's lines are not gathered in one task: those of a product with
    more than ``block`` lines are dealt by ``block`` carts, and running totals are
    kept between the blocks and within each.  All other products are one block.
    The lines that count are written first, so that carts are priced once.
    """
    listing = F.when(F.col("cart_id").isNull(), F.col("cart_src_pos"))
    first = F.min("cart_src_pos").over(Window.partitionBy("cart_id", listing))
    counted = (lines.select("cart_src_pos", "item_pos", "cart_id", "product_id", "quantity", stock.cast("bigint").alias("_stock"))
               .withColumn("_first", first)
               .where((F.col("cart_src_pos") == F.col("_first")) & F.col("product_id").isNotNull()).drop("_first"))
    counted = stored(counted, "counted-lines", "zstd")
    # Also written: as their size is then known, Spark sends the few best sellers to every task.
    best = stored(counted.groupBy("product_id").count().where(F.col("count") > block)
                  .select("product_id", F.lit(True).alias("_best")), "best-sellers")

    def earlier(total: Column, within: list[str], order: list[str]) -> Column:
        so_far = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(total).over(so_far), F.lit(0))

    asked = F.greatest(F.coalesce(F.col("quantity"), F.lit(0)), F.lit(0)).cast("bigint")
    cart_block = F.floor(F.col("cart_src_pos") / block)
    blocks = (counted.join(best, "product_id").groupBy("product_id", cart_block.alias("_block")).agg(F.sum(asked).alias("_sum"))
              .select("product_id", "_block", earlier(F.col("_sum"), ["product_id"], ["_block"]).alias("_blocks_before")))
    # Moved before the units asked for are worked out, so that these are not moved beside the quantities.
    dealt = (counted.join(best, "product_id", "left")
             .withColumn("_block", F.when(F.col("_best"), cart_block).otherwise(0)).drop("_best")
             .repartition("product_id", "_block")
             .withColumn("_before", earlier(asked, ["product_id", "_block"], ["cart_src_pos", "item_pos"])))
    left = F.col("_stock") - F.coalesce(F.col("_blocks_before"), F.lit(0)) - F.col("_before")
    delivered = F.greatest(F.least(asked, left), F.lit(0))
    return (dealt.join(blocks, ["product_id", "_block"], "left")
            .select("cart_src_pos", "item_pos", "cart_id", "product_id", "quantity", delivered.cast("int").alias("delivered"),
                    (asked - delivered).cast("int").alias("missing")))
