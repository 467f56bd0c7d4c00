"""Set difference with SQL `NOT IN` rules, computed by grouping.

`x NOT IN (subquery)` is unknown, hence false, for every x once the
subquery holds a NULL, and a NULL x passes only when the subquery is empty.
Spark plans `NOT IN` as a null-aware anti join that broadcasts the whole
subquery; grouping both sides by key instead scales with the data and
needs only a one-row summary of the right side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in_flags(keyed: DataFrame, key: str, left_flag: str, right_flag: str,
                 right_rows: DataFrame | None = None) -> DataFrame:
    """Keys of `keyed` that are on the left and pass `NOT IN` the right.

    `keyed` holds one row per key (NULL included) with boolean columns
    saying whether the key occurs on the left and on the right.  The one-row
    summary of the right side is taken from `right_rows` (the right side's
    raw rows, cheaper to scan than re-grouping) when given.
    """
    # 2: the right side holds a NULL; 1: it holds only non-NULL keys; 0: it is empty.
    if right_rows is not None:
        state = F.when(F.col(key).isNull(), F.lit(2)).otherwise(F.lit(1))
        right_state = right_rows.agg(F.coalesce(F.max(state), F.lit(0))).scalar()
    else:
        right_state = keyed.agg(F.coalesce(F.max(
            F.when(F.col(right_flag) & F.col(key).isNull(), F.lit(2))
            .when(F.col(right_flag), F.lit(1))
            .otherwise(F.lit(0))), F.lit(0)).alias("state")).scalar()
    keep: Column = (F.col(left_flag) & ~F.col(right_flag) & (right_state < 2)
                    & (F.col(key).isNotNull() | (right_state == 0)))
    return keyed.where(keep).select(key)
