"""Declared schemas of the store, warehouse and demand tables."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

SHOPPING_CART = T.StructType([
    T.StructField("cart_item_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("review_date", T.DateType()),
])

STORE_TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "shop_deliveries": DELIVERIES,
}

CUSTOMER_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])

PRODUCT_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])

FACTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_dim_id", T.LongType()),
    T.StructField("customer_dim_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(10, 2)),
])

ORDER_DOCUMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])

CUBE = T.StructType([
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("items_count", T.LongType()),
])

PREDICTIONS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
