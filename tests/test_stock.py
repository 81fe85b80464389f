"""Stock allocation against SQL, and with blocks so small that running totals cross them."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.stock import allocate_stock
from tillroll.plans import pricing, reference_sql, snapshot
from tests.helpers import assert_same_rows, duck, rows_of

LINES = "cart_src_pos long, item_pos int, cart_id long, product_id long, quantity int"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(pricing.allocate_stock(spark, folder), duck(folder), reference_sql("allocate_stock"))


def test_block_size_changes_nothing(spark, small):
    lines = snapshot.build_order_lines(spark, small)
    whole, cut = (rows_of(allocate_stock(lines, F.col("product_id") % 40 + 1, block)) for block in (1 << 40, 3))
    assert whole == cut and any(row[5] and row[6] for row in whole)


def test_copies_gaps_and_partial_lines(spark):
    lines = spark.createDataFrame([
        (0, 0, 1, 7, 3), (0, 1, 1, 7, None), (0, 2, 1, 7, -2),
        (1, 0, 1, 7, 3),                                    # cart 1 listed again
        (2, 0, None, 7, 4), (3, 0, None, 7, 4),             # two carts without an id
        (4, 0, 5, 7, 1), (4, 1, 5, 8, 1)], LINES)
    got = allocate_stock(lines, F.lit(9), block=2).orderBy("cart_src_pos", "item_pos").collect()
    assert [(r.cart_src_pos, r.item_pos, r.delivered, r.missing) for r in got] == [
        (0, 0, 3, 0), (0, 1, 0, 0), (0, 2, 0, 0), (2, 0, 4, 0), (3, 0, 2, 2), (4, 0, 0, 1), (4, 1, 1, 0)]
    assert not allocate_stock(lines.limit(0), F.lit(9)).count()


def test_carts_are_priced_once(spark, small, capsys):
    pricing.allocate_stock(spark, small).explain()
    assert capsys.readouterr().out.count("posexplode") <= 1


def test_best_sellers_and_lines_without_a_product(spark):
    lines = spark.createDataFrame(
        [(cart, 0, cart, 7, 2) for cart in range(8)]            # more lines than a block
        + [(cart, 1, cart, 8, 2) for cart in (0, 3, 7)]         # no more than that, in several blocks
        + [(1, 2, 1, None, 5), (9, 0, 9, 8, None)]
        + [(10, 0, 10, None, 1), (11, 0, 10, 9, 1)], LINES)     # the first listing has no product
    got = allocate_stock(lines, F.lit(5), block=4).orderBy("product_id", "cart_src_pos").collect()
    assert [(r.product_id, r.cart_src_pos, r.delivered, r.missing) for r in got] == [
        (7, 0, 2, 0), (7, 1, 2, 0), (7, 2, 1, 1), *[(7, cart, 0, 2) for cart in range(3, 8)],
        (8, 0, 2, 0), (8, 3, 2, 0), (8, 7, 1, 1), (8, 9, 0, 0)]
