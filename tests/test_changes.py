import pytest

from tillroll.plans import changes, reference_sql, snapshot
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("name", ["price_changes", "user_city_changes", "reconcile_stored_carts"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_changes_match_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(changes, name)(spark, folder), duck(folder), reference_sql(name))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_lines_survive_a_csv_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    back = snapshot.export_order_lines_csv(spark, folder)
    lines = snapshot.build_order_lines(spark, folder)
    assert back.dtypes == lines.dtypes
    assert rows_of(back) == rows_of(lines)


def test_csv_keeps_empty_text_apart_from_null_and_spaces(spark, scratch):
    from tillroll.sinks import write_csv
    df = spark.createDataFrame([(1, ""), (2, None), (3, "  a, \"b\"\nc  ")], "k int, s string")
    assert sorted(write_csv(df, scratch + "/csv").collect()) == sorted(df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_products_survive_a_json_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    back = snapshot.export_clean_products_json(spark, folder)
    clean = snapshot.enriched_products(spark, folder)
    assert rows_of(back) == rows_of(clean)


def test_cart_items_are_priced_without_sorting_them(spark, small, capsys):
    snapshot.build_order_lines(spark, small).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
