import pytest

from tillroll.plans import facts, quality, reference_sql
from tests.helpers import assert_same_rows, duck

FACT_QUERIES = [
    "daily_category_revenue", "monthly_revenue_trend", "cumulative_daily_revenue",
    "user_order_summary", "city_revenue", "top_products_per_category", "category_month_rollup",
    "price_bucket_revenue", "weekday_sales", "top_customers", "new_vs_returning_customers",
    "cart_totals", "repeat_customer_rate", "rfm_segments", "stale_dimension_rows",
    "lookup_user_orders", "cohort_retention", "category_share_shift", "sales_anomalies",
]
QUALITY_QUERIES = ["check_foreign_keys", "check_primary_keys", "validate_products_gate"]


@pytest.mark.parametrize("name", FACT_QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_fact_queries_match_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(facts, name)(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql(name))


@pytest.mark.parametrize("name", QUALITY_QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_queries_match_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(quality, name)(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql(name))
