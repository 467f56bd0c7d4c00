"""Declared schemas of the five marketplace tables.

Tables are always read with these schemas, never inferred, so a file whose
types drift fails fast instead of silently changing report results.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("reg_date", T.DateType()),
])

RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opening_hours", T.StringType()),
])

RIDERS = T.StructType([
    T.StructField("rider_id", T.LongType()),
    T.StructField("rider_name", T.StringType()),
    T.StructField("sign_up", T.DateType()),
])

# Clock times stay as raw text here; functions.clock parses them.
FOOD_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("order_item", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("rider_id", T.LongType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("delivery_time", T.StringType()),
])

BY_NAME = {
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "riders": RIDERS,
    "food_orders": FOOD_ORDERS,
    "deliveries": DELIVERIES,
}

TABLE_NAMES = tuple(BY_NAME)
