"""Streaming jobs over an export folder: `job(spark, folder) -> DataFrame`.

Each job streams the folder's tables with an available-now trigger, keeps
its checkpoint and result under the session's shared folder, and returns
the result table.  Running it again picks up only data it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.demand import ORDER_TIME_SLOTS_SQL
from ..plans.quality import CURATE_FOOD_ORDERS_SQL, CURATED_ORDER_COLUMNS, DELIVERY_COLUMNS
from ..plans.restaurants import UNDELIVERED_ORDERS_SQL
from ..plans.riders import RIDER_MONTHLY_EARNINGS_SQL
from ..session import work_folder
from ..sources import read_table
from . import feeds, pipelines


def _paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = work_folder(spark, job, folder)
    return base + "/table", base + "/checkpoint"


def stream_order_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_order_slot_counts", folder)
    q = feeds.to_snapshot(pipelines.order_slot_counts(feeds.export_stream(spark, folder, "food_orders")), table, ckpt)
    q.awaitTermination()
    return spark.read.parquet(table)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_monthly_sales", folder)
    q = feeds.to_snapshot(pipelines.monthly_sales(feeds.export_stream(spark, folder, "food_orders")), table, ckpt)
    q.awaitTermination()
    return spark.read.parquet(table).select("year", "month", "total_orders", "total_sales")


def stream_city_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_city_daily_revenue", folder)
    df = pipelines.city_daily_revenue(feeds.export_stream(spark, folder, "food_orders"),
                                      read_table(spark, folder, "restaurants"))
    feeds.to_upserts(df, table, ckpt).awaitTermination()
    return feeds.read_upserts(spark, table, ["city", "order_date"])


def stream_rider_earnings(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_rider_earnings", folder)
    df = pipelines.rider_earnings(feeds.export_stream(spark, folder, "deliveries"),
                                  read_table(spark, folder, "food_orders"), read_table(spark, folder, "riders"))
    feeds.to_upserts(df, table, ckpt).awaitTermination()
    return feeds.read_upserts(spark, table, ["rider_id", "rider_name", "month_name"])


def stream_deliveries_dedup(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_deliveries_dedup", folder)
    df = pipelines.first_deliveries(feeds.export_stream(spark, folder, "deliveries"))
    feeds.to_files(df, table, ckpt).awaitTermination()
    return spark.read.parquet(table).select(*DELIVERY_COLUMNS)


def stream_curated_orders_restart(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_curated_orders", folder)
    df = pipelines.curated_orders(feeds.export_stream(spark, folder, "food_orders"))
    feeds.to_files(df, table, ckpt, partition_by=["order_month"]).awaitTermination()
    return spark.read.parquet(table).select(*CURATED_ORDER_COLUMNS)


def undelivered_by_restaurant(status: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders that wait for a delivery row, per restaurant name and city."""
    per = status.where("waiting").groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    named = per.join(restaurants.select("restaurant_id", "restaurant_name", "city"), "restaurant_id", "left")
    out = named.groupBy("restaurant_name", "city").agg(F.sum("n").cast("long").alias("no_of_not_delivered_orders"))
    return out.orderBy(F.col("no_of_not_delivered_orders").desc(), "restaurant_name", "city")


def stream_undelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_undelivered_orders", folder)
    status = pipelines.order_delivery_status(feeds.export_stream(spark, folder, "food_orders"),
                                             feeds.export_stream(spark, folder, "deliveries"))
    feeds.to_upserts(status, table, ckpt).awaitTermination()
    return undelivered_by_restaurant(feeds.read_upserts(spark, table, ["order_id"]), read_table(spark, folder, "restaurants"))


def stream_daily_orders_watermark(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_daily_orders_watermark", folder)
    df = pipelines.daily_orders_with_watermark(feeds.export_stream(spark, folder, "food_orders"))
    feeds.to_upserts(df, table, ckpt).awaitTermination()
    return feeds.read_upserts(spark, table, ["order_date"])


# Once a feed has fully arrived, each streaming result equals a batch statement.
STREAM_ORDER_SLOT_COUNTS_SQL = ORDER_TIME_SLOTS_SQL
STREAM_MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales
FROM food_orders GROUP BY 1, 2
"""
STREAM_CITY_DAILY_REVENUE_SQL = """
SELECT r.city, o.order_date, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id GROUP BY 1, 2
"""
STREAM_RIDER_EARNINGS_SQL = RIDER_MONTHLY_EARNINGS_SQL
STREAM_DELIVERIES_DEDUP_SQL = """
SELECT delivery_id, any_value(order_id) AS order_id, any_value(rider_id) AS rider_id,
       any_value(delivery_status) AS delivery_status, any_value(delivery_time) AS delivery_time
FROM deliveries GROUP BY delivery_id
"""
STREAM_CURATED_ORDERS_RESTART_SQL = CURATE_FOOD_ORDERS_SQL
STREAM_UNDELIVERED_ORDERS_SQL = UNDELIVERED_ORDERS_SQL
