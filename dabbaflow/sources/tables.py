"""Parquet tables of a marketplace export, read with declared schemas.

A table folder holds one `<name>.parquet` per table.  Reading with the
declared schema (no inference) lets Spark prune columns and push filters
into the scan, and fails fast when a file's types drift.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    customers: DataFrame
    restaurants: DataFrame
    riders: DataFrame
    orders: DataFrame
    deliveries: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily bind the five tables of one export folder."""
    return Tables(
        customers=read_table(spark, folder, "customers"),
        restaurants=read_table(spark, folder, "restaurants"),
        riders=read_table(spark, folder, "riders"),
        orders=read_table(spark, folder, "food_orders"),
        deliveries=read_table(spark, folder, "deliveries"),
    )
