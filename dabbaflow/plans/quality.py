"""Data-quality jobs: curated tables, key integrity, delivery status and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clock_flag, clock_seconds, is_delivered
from . import sqltext as S

DELIVERY_COLUMNS = ["delivery_id", "order_id", "rider_id", "delivery_status", "delivery_time"]
CURATED_ORDER_COLUMNS = ["order_id", "customer_id", "restaurant_id", "order_item", "order_date", "order_time",
                         "total_amount", "order_seconds", "time_flag"]


def curate_orders(orders: DataFrame) -> DataFrame:
    """Raw order columns unchanged, plus order_seconds and a time_flag ('ok', 'missing', 'malformed')."""
    flag = clock_flag(F.col("order_time"))
    return orders.select("*", F.when(flag == "ok", clock_seconds(F.col("order_time"))).cast("int").alias("order_seconds"),
                         flag.alias("time_flag"))


def curate_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Exact repeated rows dropped; raw columns plus delivery_seconds, is_delivered and time_flag."""
    flag = clock_flag(F.col("delivery_time"))
    return deliveries.select(*DELIVERY_COLUMNS).dropDuplicates().select(
        "*", F.when(flag == "ok", clock_seconds(F.col("delivery_time"))).cast("int").alias("delivery_seconds"),
        is_delivered(F.col("delivery_status")).alias("is_delivered"), flag.alias("time_flag"))


def _flag_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN 'missing' WHEN {S.clock_text(col)} IS NULL THEN 'malformed' ELSE 'ok' END"


CURATE_FOOD_ORDERS_SQL = f"""
SELECT *, CAST({S.clock_seconds('order_time')} AS INTEGER) AS order_seconds, {_flag_sql('order_time')} AS time_flag
FROM food_orders
"""

CURATE_DELIVERIES_SQL = f"""
SELECT *, CAST({S.clock_seconds('delivery_time')} AS INTEGER) AS delivery_seconds,
       {S.delivered('delivery_status')} AS is_delivered, {_flag_sql('delivery_time')} AS time_flag
FROM (SELECT DISTINCT delivery_id, order_id, rider_id, delivery_status, delivery_time FROM deliveries)
"""


def time_flag_counts(curated: DataFrame) -> DataFrame:
    """Rows per time_flag of a curated table."""
    return curated.groupBy("time_flag").agg(F.count(F.lit(1)).alias("rows"))


def delivery_status_summary(deliveries: DataFrame) -> DataFrame:
    """Rows and distinct deliveries per raw status spelling, and whether it counts as delivered."""
    return (deliveries.groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("delivery_id").alias("distinct_deliveries"))
            .withColumn("is_delivered", is_delivered(F.col("delivery_status"))))


DELIVERY_STATUS_SUMMARY_SQL = f"""
SELECT delivery_status, count(*) AS rows, count(DISTINCT delivery_id) AS distinct_deliveries,
       {S.delivered('delivery_status')} AS is_delivered
FROM deliveries GROUP BY delivery_status
"""


def delivery_duplicates(deliveries: DataFrame) -> DataFrame:
    """Orders with several delivery rows: exact repeats told apart from genuine second attempts."""
    distinct_rows = deliveries.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per = distinct_rows.groupBy("order_id").agg(
        F.sum("copies").cast("long").alias("delivery_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(is_delivered(F.col("delivery_status"))).alias("delivered_rows"))
    return (per.where(F.col("delivery_rows") > 1)
            .select("order_id", "delivery_rows", "distinct_rows",
                    (F.col("delivery_rows") - F.col("distinct_rows")).alias("repeated_rows"), "delivered_rows"))


DELIVERY_DUPLICATES_SQL = f"""
WITH d AS (SELECT delivery_id, order_id, rider_id, delivery_status, delivery_time, count(*) AS copies
           FROM deliveries GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS delivery_rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE {S.delivered('delivery_status')}) AS delivered_rows
FROM d GROUP BY order_id HAVING sum(copies) > 1
"""

RELATIONSHIPS = (
    ("food_orders.customer_id->customers", "orders", "customer_id", "customers", "customer_id"),
    ("food_orders.restaurant_id->restaurants", "orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("deliveries.rider_id->riders", "deliveries", "rider_id", "riders", "rider_id"),
    ("deliveries.order_id->food_orders", "deliveries", "order_id", "orders", "order_id"),
)


def reference_integrity_check(tables) -> DataFrame:
    """Null, dangling and matched references for each of the four foreign keys.

    Child rows are first counted per reference value, so a hot restaurant or
    customer becomes one row before it meets the parent keys.  The result
    raises an error when evaluated if any parent key is NULL or repeated.
    """
    parts = []
    for name, child_t, ref, parent_t, key in RELATIONSHIPS:
        child, parent = getattr(tables, child_t), getattr(tables, parent_t)
        per_ref = child.groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        keys = parent.select(F.col(key).alias("ref"), F.lit(True).alias("known"))
        j = per_ref.join(keys, "ref", "left")
        # Parent rows minus distinct non-NULL keys: above 0 when a key is NULL or repeated.
        bad_keys = parent.agg(F.count(F.lit(1)) - F.count_distinct(F.col(key))).scalar()
        dangling = F.col("ref").isNotNull() & F.col("known").isNull()
        parts.append(j.agg(
            F.sum("n").alias("child_rows"),
            F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_refs"),
            F.sum(F.when(dangling, F.col("n"))).alias("dangling_refs"),
            F.count_if(dangling).alias("distinct_dangling"))
            # a filter stays in the plan whichever columns are asked for
            .where(F.when(bad_keys > 0, F.raise_error(F.lit(f"parent key of {name} is NULL or repeated")).cast("boolean"))
                   .otherwise(F.lit(True)))
            .select(F.lit(name).alias("relationship"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("child_rows", "null_refs", "dangling_refs", "distinct_dangling")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relationship", "child_rows", "null_refs", "dangling_refs",
                      (F.col("child_rows") - F.col("null_refs") - F.col("dangling_refs")).alias("matched_refs"),
                      "distinct_dangling")


def _integrity_sql(name: str, child: str, ref: str, parent: str, key: str) -> str:
    return f"""
  SELECT '{name}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE c.{ref} IS NULL) AS null_refs,
         count(*) FILTER (WHERE c.{ref} IS NOT NULL AND p.{key} IS NULL) AS dangling_refs,
         count(*) FILTER (WHERE p.{key} IS NOT NULL) AS matched_refs,
         count(DISTINCT c.{ref}) FILTER (WHERE c.{ref} IS NOT NULL AND p.{key} IS NULL) AS distinct_dangling
  FROM {child} c LEFT JOIN {parent} p ON c.{ref} = p.{key}"""


REFERENCE_INTEGRITY_CHECK_SQL = " UNION ALL ".join([
    _integrity_sql("food_orders.customer_id->customers", "food_orders", "customer_id", "customers", "customer_id"),
    _integrity_sql("food_orders.restaurant_id->restaurants", "food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    _integrity_sql("deliveries.rider_id->riders", "deliveries", "rider_id", "riders", "rider_id"),
    _integrity_sql("deliveries.order_id->food_orders", "deliveries", "order_id", "food_orders", "order_id"),
])
