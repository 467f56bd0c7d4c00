"""Small invented tables and result helpers for the report tests."""

import datetime as dt
import os
from decimal import Decimal

import duckdb

from dabbaflow import schemas
from dabbaflow.sources import Tables

TABLES = ["customers", "restaurants", "riders", "food_orders", "deliveries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def make_tables(spark, customers=(), restaurants=(), riders=(), orders=(), deliveries=()) -> Tables:
    """Small invented tables for worked examples."""
    return Tables(
        customers=spark.createDataFrame(list(customers), schemas.CUSTOMERS),
        restaurants=spark.createDataFrame(list(restaurants), schemas.RESTAURANTS),
        riders=spark.createDataFrame(list(riders), schemas.RIDERS),
        orders=spark.createDataFrame(list(orders), schemas.FOOD_ORDERS),
        deliveries=spark.createDataFrame(list(deliveries), schemas.DELIVERIES),
    )


def order(order_id, customer_id=1, restaurant_id=1, item="Dosa", day="2023-05-01", time="12:00:00", amount="100.00"):
    return (order_id, customer_id, restaurant_id, item, dt.date.fromisoformat(day), time,
            None if amount is None else Decimal(amount))


def delivery(delivery_id, order_id, rider_id=1, status="Delivered", time="12:30:00"):
    return (delivery_id, order_id, rider_id, status, time)
