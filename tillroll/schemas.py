"""Declared schemas of the inputs, derived datasets and warehouse tables."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StructType([
        T.StructField("rate", T.DoubleType()),
        T.StructField("count", T.IntegerType()),
    ])),
    T.StructField("src_pos", T.LongType()),
])

CART_ITEM = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

CARTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("products", T.ArrayType(CART_ITEM)),
    T.StructField("__v", T.IntegerType()),
    T.StructField("src_pos", T.LongType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ])),
    T.StructField("address", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geolocation", T.StructType([
            T.StructField("lat", T.StringType()),
            T.StructField("long", T.StringType()),
        ])),
    ])),
    T.StructField("phone", T.StringType()),
    T.StructField("src_pos", T.LongType()),
])

# The raw snapshot tables by name; ``src_pos`` is ours, not the source's.
SNAPSHOTS = {"products": PRODUCTS, "carts": CARTS, "users": USERS}

CLEAN_PRODUCTS = T.StructType([
    T.StructField("src_pos", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("title_clean", T.StringType()),
    T.StructField("rating_score", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("price_bucket", T.StringType()),
    T.StructField("discount_suggestion", T.StringType()),
    T.StructField("stock_units", T.IntegerType()),
    T.StructField("stock_status", T.StringType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("price_bucket", T.StringType()),
    T.StructField("rating_score", T.DecimalType(3, 2)),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("high_rated", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

USER_DIM = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ORDER_FACT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CATEGORY_SALES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(12, 2)),
    T.StructField("avg_order_value", T.DecimalType(10, 2)),
    T.StructField("report_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# The four warehouse tables by name.
WAREHOUSE = {
    "product_dim": PRODUCT_DIM,
    "user_dim": USER_DIM,
    "order_fact": ORDER_FACT,
    "agg_category_sales": CATEGORY_SALES,
}
