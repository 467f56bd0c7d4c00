"""Streaming transformations; each matches a batch report once the feed has fully arrived."""

from __future__ import annotations

from decimal import Decimal
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock_hour, slot_label
from ..plans.quality import curate_orders


def order_slot_counts(orders: DataFrame) -> DataFrame:
    """Running orders per two-hour slot of the day."""
    return (orders.groupBy(slot_label(clock_hour(F.col("order_time"))).alias("time_slot"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Running orders and sales per calendar month of the order date; late rows land in their month."""
    return (orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast(T.DecimalType(22, 2)).alias("total_sales")))


def city_daily_revenue(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Running orders and revenue per city and order date, orders joined to a static restaurant table."""
    return (orders.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
            .groupBy("city", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(T.DecimalType(22, 2)).alias("revenue")))


def rider_earnings(deliveries: DataFrame, orders: DataFrame, riders: DataFrame,
                   rate: Decimal = Decimal("0.08")) -> DataFrame:
    """Running rider pay per order month ('MM-yy') as delivery rows arrive against static orders."""
    o = orders.select("order_id", "total_amount", F.date_format("order_date", "MM-yy").alias("month_name"))
    pairs = (deliveries.select("order_id", "rider_id").join(o, "order_id")
             .join(riders.select("rider_id", "rider_name"), "rider_id"))
    return (pairs.groupBy("rider_id", "rider_name", "month_name")
            .agg(F.sum(F.round(F.col("total_amount") * F.lit(rate), 2)).cast(T.DecimalType(26, 2))
                 .alias("ind_rider_earnings")))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery id once, the first time it is seen; later copies are dropped.

    Delivery rows carry a time of day but no date, so no watermark can bound
    how late a copy may come: the state keeps every delivery id seen, which is
    what RocksDB state storage (see `session.RECOMMENDED_CONF`) is for.
    """
    return deliveries.dropDuplicates(["delivery_id"])


def curated_orders(orders: DataFrame) -> DataFrame:
    """Curated order rows (parsed time, time flag) with their order month for partitioning."""
    return curate_orders(orders).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))


def daily_orders_with_watermark(orders: DataFrame, allowed_delay: str = "3 days") -> DataFrame:
    """Running orders per order date, final once the watermark passes the day.

    Rows arriving more than `allowed_delay` behind the latest order date of
    earlier batches are dropped, which bounds the state to the open days.
    """
    return (orders.withColumn("order_ts", F.col("order_date").cast("timestamp"))
            .withWatermark("order_ts", allowed_delay)
            .groupBy("order_ts")
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.to_date("order_ts").alias("order_date"), "orders"))


def order_delivery_status(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order id: its restaurant, and whether it still waits for its first delivery row.

    Both feeds merge into one stream keyed by order id; a delivery may arrive
    before its order.  Only what has arrived decides, never the time at which
    it did, so a restart under another clock changes nothing.
    """
    events = (orders.select("order_id", "restaurant_id", F.lit(True).alias("is_order"))
              .unionByName(deliveries.select("order_id", F.lit(None).cast("long").alias("restaurant_id"),
                                             F.lit(False).alias("is_order"))))
    status = events.groupBy("order_id").agg(F.max("restaurant_id").alias("restaurant_id"),
                                            F.bool_or("is_order").alias("has_order"), F.bool_and("is_order").alias("waiting"))
    return status.where("has_order").drop("has_order")
