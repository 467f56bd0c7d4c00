"""Derived frames and predicates that several reports share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clock_seconds, elapsed_seconds, is_delivered


def in_year(day: str, year: int) -> Column:
    """order_date within one calendar year, as a range Parquet can push down."""
    return (F.col(day) >= F.lit(dt.date(year, 1, 1))) & (F.col(day) < F.lit(dt.date(year + 1, 1, 1)))


def month_key(day: str = "order_date") -> Column:
    return F.date_format(F.col(day), "yyyy-MM")


def delivered_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(is_delivered(F.col("delivery_status")))


def matched_rows(orders: DataFrame, deliveries: DataFrame, order_cols: list, delivery_cols: list) -> DataFrame:
    """One row per (order, delivery row) pair: order_id and the given columns of each side.

    `deliveries` may already carry the columns of their orders, as `MATCHED_COLUMNS`
    lists them; then nothing is joined again and `orders` is not read.
    """
    if "order_date" in deliveries.columns:
        return deliveries.select("order_id", *delivery_cols, *order_cols)
    return deliveries.select("order_id", *delivery_cols).join(orders.select("order_id", *order_cols), "order_id")


#: Columns of orders and of deliveries that reports on matched rows read.
MATCHED_COLUMNS = ["order_date", "order_time", "restaurant_id", "total_amount"], ["rider_id", "delivery_status", "delivery_time"]


def order_delivery_pairs(orders: DataFrame, deliveries: DataFrame, delivered_only: bool,
                         order_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (order, delivery row) pair with its elapsed seconds.

    Every matching pair counts, so repeated delivery rows count again.
    Columns: rider_id, is_delivered, elapsed, plus `order_cols` of orders.
    """
    d = delivered_rows(deliveries) if delivered_only else deliveries
    pairs = matched_rows(orders, d, [clock_seconds(F.col("order_time")).alias("order_seconds"), *order_cols],
                         ["rider_id", is_delivered(F.col("delivery_status")).alias("is_delivered"),
                          clock_seconds(F.col("delivery_time")).alias("delivery_seconds")])
    return pairs.withColumn("elapsed", elapsed_seconds(F.col("order_seconds"), F.col("delivery_seconds")))


def minute_hundredths(elapsed: Column) -> Column:
    """elapsed seconds as minutes rounded half up to 2 places, in hundredths."""
    return F.call_function("div", elapsed.cast("long") * 200 + 60, F.lit(120).cast("long"))
