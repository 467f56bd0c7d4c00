"""Ranking with ties.

`top_per_group` keeps every row whose value equals its group's best, like
`RANK() = 1`.  Spark plans the rank filter as a `WindowGroupLimit`, so each
task drops losing rows before the shuffle.  It is meant for already
aggregated inputs, where a group holds a bounded number of rows.

`global_rank` ranks rows over the whole table without moving all rows to
one task: it counts rows per distinct value, ranks the (much smaller) value
histogram, and joins the rank back on the value.

`top_distinct_values` keeps rows whose value is among the n best distinct
values, like `DENSE_RANK() <= n`, using a distributed top-n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, descending: bool, nulls_first: bool) -> Column:
    col = F.col(value)
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def top_per_group(df: DataFrame, group_cols: list[str], value: str, descending: bool = True) -> DataFrame:
    """Rows whose `value` is the best of their group; ties all kept."""
    w = Window.partitionBy(*group_cols).orderBy(_order(value, descending, nulls_first=False))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def global_rank(df: DataFrame, value: str, out: str, descending: bool, nulls_first: bool) -> DataFrame:
    """Add `out` = 1 + number of rows ranked strictly before the row's value.

    NULL values rank first or last as asked; equal values share a rank and
    leave a gap after them, as SQL RANK() does.
    """
    return global_ranks(df, value, [(out, descending, nulls_first)])


def global_ranks(df: DataFrame, value: str, ranks: list[tuple[str, bool, bool]]) -> DataFrame:
    """Several RANK() columns over the whole table from one value histogram.

    `ranks` lists (column, descending, nulls_first).  The histogram holds one
    row per distinct value, so only it passes through a single task; the
    ranks are joined back on the value (NULL matching NULL).
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cols = [F.col(value).alias("_v")]
    for out, descending, nulls_first in ranks:
        before = Window.orderBy(_order(value, descending, nulls_first)).rowsBetween(Window.unboundedPreceding, -1)
        cols.append((F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(out))
    table = hist.select(*cols)
    return df.join(table, df[value].eqNullSafe(table["_v"]), "inner").drop("_v")


def rank_in_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add `out`: RANK() by descending `value` within `group`, NULL last, without a task that holds a whole group.

    A group is cut into ranges of the value, 64 to each doubling.  Rows are
    ranked inside their range, and each range starts after the rows of all
    higher ones.
    """
    size = F.col(value).cast("double")
    part = F.when(F.col(value).isNull(), F.lit(-(1 << 20))).when(size < 1, F.lit(-1)).otherwise(F.floor(F.log2(size) * 64)).cast("int")
    df = df.withColumn("_part", part)
    higher = Window.partitionBy("_group").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_group", "_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_start"))
    inside = F.rank().over(Window.partitionBy(group, "_part").orderBy(F.col(value).desc_nulls_last()))
    ranked = df.withColumn("_inside", inside).join(starts, F.col(group).eqNullSafe(F.col("_group")) & F.col("_part").eqNullSafe(F.col("_range")))
    return ranked.withColumn(out, (F.col("_start") + F.col("_inside")).cast("int")).drop("_part", "_group", "_range", "_start", "_inside")


def top_distinct_values(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose `value` is among the `n` highest distinct values (dense rank <= n)."""
    best = (df.select(value).where(F.col(value).isNotNull()).distinct()
            .orderBy(F.col(value).desc()).limit(n))
    return df.join(best, value, "left_semi")
