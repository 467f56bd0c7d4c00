"""Gapless numbers for the rows of each group, without a task that holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import hash_part, with_small

ROWS_PER_PART = 4096


def numbered(rows: DataFrame, group: str, position: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds a number from 0 for each row of a group, by a 64-bit hash and then the tie columns.

    Rows are numbered inside small ranges of the hash; each range starts where
    the ranges before it end.  rows is read twice, so it should be a written table.
    """
    parts = max(1, math.ceil(rows.count() / ROWS_PER_PART))
    rows = rows.withColumn("_position", position).withColumn("_part", hash_part(F.col("_position"), parts))
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_rows"))
    starts = counts.withColumn("_start", F.sum("_rows").over(Window.partitionBy("_group").orderBy("_of")) - F.col("_rows")).drop("_rows")
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_position", *ties)) - 1
    joined = with_small(rows.withColumn("_inside", inside), starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).drop("_position", "_part", "_group", "_of", "_start", "_inside")
