"""Steps that several corpus operations share: written results, cells of a key, small joins."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

#: A table of up to so many rows may be broadcast; it is counted first.
SMALL_ROWS = 50_000


def new_folder(spark, name: str) -> str:
    """A folder of its own, not yet made, in the shared working folder."""
    return f"{shared_root(spark)}/dabbaflow/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder: later steps neither repeat the work nor lose it with an executor."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_small(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Joins a table that is nearly always small: broadcast after a count, else joined by a shuffle."""
    few = right.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return left.join(F.broadcast(right) if few else right, on, how)


def hash_part(position: Column, parts: int) -> Column:
    """Part 0 to parts - 1 of a 64-bit hash; parts follow the order of the hashes."""
    return F.least(F.lit(parts - 1), F.floor((position / F.lit(2.0**64) + 0.5) * parts)).cast("int")


def key_cells(df: DataFrame, key: str, weight: Column, per_cell: float) -> Column:
    """A cell number for each row, rising with a numeric key, so that cells hold about per_cell of a weight.

    Up to 64 quantiles of the key cut its range, and equal steps cut each part
    further, so gaps and crowded ranges of the key do little harm.  Rows of one
    key share a cell; null keys come first.
    """
    cuts = [n / 64 for n in range(65)]
    total, rows, bounds = df.agg(F.sum(weight), F.count("*"), F.percentile_approx(key, cuts, 1000)).first()
    bounds = sorted(set(bounds or [0]))
    steps = max(1, math.ceil((total or 0) / per_cell / max(1, len(bounds) - 1)))
    if (total or 0) <= per_cell or len(bounds) < 2:
        return F.lit(0).cast("long")
    ends = F.array(*map(F.lit, bounds))
    part = F.least(F.greatest(F.size(F.filter(ends, lambda x: x <= F.col(key))), F.lit(1)), F.lit(len(bounds) - 1))
    low, high = F.element_at(ends, part), F.element_at(ends, part + 1)
    inner = F.floor((F.col(key) - low) * steps / (high - low))
    cell = part * steps + F.least(F.greatest(inner, F.lit(0)), F.lit(steps - 1))
    return F.when(F.col(key).isNull(), 0).otherwise(cell).cast("long")
