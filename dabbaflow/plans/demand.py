"""Demand reports: time-of-day slots, monthly and daily sales, seasons, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock_hour, season, slot_label, slot_start
from ..operators import top_per_group
from . import sqltext as S
from .common import month_key

MONEY = T.DecimalType(22, 2)


def _hours(orders: DataFrame) -> DataFrame:
    return orders.select(clock_hour(F.col("order_time")).alias("hour"))


def order_time_slots(orders: DataFrame) -> DataFrame:
    """Orders per two-hour slot of the day, busiest first; unreadable times form a NULL slot."""
    return (_hours(orders).groupBy(slot_label(F.col("hour")).alias("time_slot"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), "time_slot"))


_SQL_HOUR = f"CAST(substr({S.clock_text('order_time')}, 1, 2) AS INTEGER)"

ORDER_TIME_SLOTS_SQL = f"""
SELECT CASE WHEN h IS NOT NULL THEN lpad(CAST(h - h % 2 AS VARCHAR), 2, '0') || ':00 - '
            || lpad(CAST((h - h % 2 + 2) % 24 AS VARCHAR), 2, '0') || ':00' END AS time_slot,
       count(*) AS order_count
FROM (SELECT {_SQL_HOUR} AS h FROM food_orders) GROUP BY 1 ORDER BY order_count DESC
"""


def order_time_slots_rounded(orders: DataFrame, mode: str = "round") -> DataFrame:
    """Orders per two-hour bucket numbered by start and end hour, busiest first.

    `mode='round'` halves the hour, rounds half up and doubles it, so odd
    hours move up (hour 23 gives 24-26); `mode='floor'` keeps the slots of
    order_time_slots.
    """
    h = F.col("hour")
    start = (h + h % 2) if mode == "round" else slot_start(h)
    return (_hours(orders).groupBy(start.cast("long").alias("start_slot"), (start + 2).cast("long").alias("end_slot"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), "start_slot"))


ORDER_TIME_SLOTS_ROUNDED_SQL = f"""
SELECT CAST(h + h % 2 AS BIGINT) AS start_slot, CAST(h + h % 2 + 2 AS BIGINT) AS end_slot, count(*) AS order_count
FROM (SELECT {_SQL_HOUR} AS h FROM food_orders) GROUP BY 1, 2 ORDER BY order_count DESC
"""

ORDER_TIME_SLOTS_FLOOR_SQL = f"""
SELECT CAST(h - h % 2 AS BIGINT) AS start_slot, CAST(h - h % 2 + 2 AS BIGINT) AS end_slot, count(*) AS order_count
FROM (SELECT {_SQL_HOUR} AS h FROM food_orders) GROUP BY 1, 2 ORDER BY order_count DESC
"""


def peak_slot_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each city's busiest two-hour slot; ties all kept, unreadable times left out.

    Orders are counted per (restaurant, slot) before the restaurant join.
    """
    per = (orders.select("restaurant_id", slot_label(clock_hour(F.col("order_time"))).alias("time_slot"))
           .where(F.col("time_slot").isNotNull())
           .groupBy("restaurant_id", "time_slot").agg(F.count(F.lit(1)).alias("n")))
    per = per.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
    counts = per.groupBy("city", "time_slot").agg(F.sum("n").cast("long").alias("order_count"))
    return top_per_group(counts, ["city"], "order_count").select("city", "time_slot", "order_count")


PEAK_SLOT_BY_CITY_SQL = f"""
SELECT city, time_slot, order_count FROM (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY order_count DESC) AS r FROM (
    SELECT r.city, lpad(CAST(h - h % 2 AS VARCHAR), 2, '0') || ':00 - '
             || lpad(CAST((h - h % 2 + 2) % 24 AS VARCHAR), 2, '0') || ':00' AS time_slot, count(*) AS order_count
    FROM (SELECT restaurant_id, {_SQL_HOUR} AS h FROM food_orders) o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
    WHERE h IS NOT NULL GROUP BY 1, 2))
WHERE r = 1
"""


def weekday_hour_demand(orders: DataFrame) -> DataFrame:
    """Orders per weekday (Sunday 1) and hour of day: a demand heat map."""
    return (orders.groupBy(F.dayofweek("order_date").cast("int").alias("week_days"),
                           clock_hour(F.col("order_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS week_days, {_SQL_HOUR} AS hour, count(*) AS orders
FROM food_orders GROUP BY 1, 2
"""


def monthly_sales_trend(orders: DataFrame) -> DataFrame:
    """Orders and sales per calendar month beside the previous observed month's sales.

    The window runs over one row per month, so its single partition stays
    small however many orders there are.
    """
    per = (orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
           .agg(F.count("order_id").alias("total_orders"), F.sum("total_amount").cast(MONEY).alias("total_sales")))
    w = Window.orderBy("year", "month")
    return per.select(F.col("month").cast("int"), F.col("year").cast("int"), "total_orders", "total_sales",
                      F.lag("total_sales").over(w).alias("prev_month_sales"))


MONTHLY_SALES_TREND_SQL = """
SELECT *, lag(total_sales) OVER (ORDER BY year, month) AS prev_month_sales FROM (
  SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(year(order_date) AS INTEGER) AS year,
         count(order_id) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales
  FROM food_orders GROUP BY 1, 2)
"""


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, distinct customers and distinct restaurants.

    Customers and restaurants are told apart in steps of their own, so that a
    task holds one of these sets at a time.
    """
    sums = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    for name in ("customers", "restaurants"):
        one = f"{name[:-1]}_id"
        seen = orders.where(F.col(one).isNotNull()).select("order_date", one).distinct()
        sums = sums.unionByName(seen.groupBy("order_date").agg(F.count(F.lit(1)).alias(name)), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)
    return sums.groupBy("order_date").agg(total("orders"), F.sum("revenue").cast(MONEY).alias("revenue"), total("customers"), total("restaurants"))


DAILY_ORDER_SUMMARY_SQL = """
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT restaurant_id) AS restaurants
FROM food_orders GROUP BY order_date
"""


def dish_season_counts(orders: DataFrame) -> DataFrame:
    """Orders of every dish in every season, all years pooled."""
    return (orders.groupBy("order_item", season(F.col("order_date")).alias("season"))
            .agg(F.count("order_id").alias("cnt_of_orders")))


_SQL_SEASON = ("CASE WHEN month(order_date) BETWEEN 2 AND 5 THEN 'Summer' "
               "WHEN month(order_date) BETWEEN 6 AND 9 THEN 'Rainy' ELSE 'Winter' END")

DISH_SEASON_COUNTS_SQL = f"""
SELECT order_item, {_SQL_SEASON} AS season, count(order_id) AS cnt_of_orders FROM food_orders GROUP BY 1, 2
"""


def seasonal_top_dishes(orders: DataFrame) -> DataFrame:
    """Each season's most ordered dish; tied dishes joined into one sorted comma list."""
    winners = top_per_group(dish_season_counts(orders), ["season"], "cnt_of_orders")
    dishes = winners.groupBy("season").agg(F.array_sort(F.collect_list("order_item")).alias("dishes"))
    return dishes.select("season", F.when(F.size("dishes") > 0, F.array_join("dishes", ",")).alias("fvrt_dish_season_wise"))


SEASONAL_TOP_DISHES_SQL = f"""
SELECT season, string_agg(order_item, ',' ORDER BY order_item) AS fvrt_dish_season_wise FROM (
  SELECT *, rank() OVER (PARTITION BY season ORDER BY cnt_of_orders DESC) AS r FROM ({DISH_SEASON_COUNTS_SQL}))
WHERE r = 1 GROUP BY season
"""


def late_arriving_orders(orders: DataFrame, rows_per_block: int = 2_000_000) -> DataFrame:
    """Orders that arrived after orders of later dates, with days late.

    Arrival order is order id order.  The running latest date over all
    earlier orders is computed in blocks of consecutive ids: a small table
    of per-block latest dates gives each block the latest date before it,
    and a window inside each block finishes the job, so no task ever holds
    more than one block.
    """
    o = orders.select("order_id", "order_date")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_block)), F.lit(1))
    bounds = o.agg(F.struct(F.min("order_id").alias("lo"),
                            (F.call_function("div", F.max("order_id") - F.min("order_id"), blocks) + 1).alias("width")))
    b = bounds.scalar()
    o = o.withColumn("block", F.call_function("div", F.col("order_id") - b["lo"], b["width"]))
    per_block = o.groupBy("block").agg(F.max("order_date").alias("block_high"))
    before_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("block", F.max("block_high").over(before_blocks).alias("prior_high"))
    inside = Window.partitionBy("block").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    with_high = (o.withColumn("inside_high", F.max("order_date").over(inside))
                 .join(prior, "block")
                 .withColumn("high_date", F.greatest("inside_high", "prior_high")))
    days = F.datediff("high_date", "order_date")
    return with_high.where(days > 1).select("order_id", "order_date", "high_date", days.cast("int").alias("days_late"))


LATE_ARRIVING_ORDERS_SQL = """
SELECT order_id, order_date, high_date, CAST(high_date - order_date AS INTEGER) AS days_late FROM (
  SELECT order_id, order_date,
         max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_date
  FROM food_orders)
WHERE high_date - order_date > 1
"""


CUBE = ("city", "month", "time_slot")


def sales_cube(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, sales and customers by city, month and two-hour slot, with every subtotal.

    Distinct customers cannot be added up.  So at each level a customer counts on
    the first of their rows in each combination, which can be.  Sorting a
    customer's rows in three ways finds those of all levels, and the subtotals are
    made from one row for each city, month and slot.
    """
    start = slot_start(clock_hour(F.col("order_time")))
    rows = (orders.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
            .groupBy("customer_id", "city", F.trunc("order_date", "month").alias("month"), start.alias("time_slot"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    firsts = {CUBE: F.lit(True)}
    for turn in range(3):
        by = CUBE[turn:] + CUBE[:turn]
        in_order = Window.partitionBy("customer_id").orderBy(*by)
        rows = rows.select("*", (F.row_number().over(in_order) == 1).alias(f"first_{turn}"), *[F.lag(c).over(in_order).alias(f"{c}_{turn}") for c in by[:2]])
        first = F.col(f"first_{turn}")
        firsts.setdefault((), first)
        for n in (1, 2):
            first = first | ~F.equal_null(F.col(by[n - 1]), F.col(f"{by[n - 1]}_{turn}"))
            firsts[tuple(c for c in CUBE if c in by[:n])] = first
    known = F.col("customer_id").isNotNull()
    levels = {"+".join(level) or "total": first for level, first in firsts.items()}
    sums = rows.groupBy(*CUBE).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), *[F.count_if(known & first).alias(f"in_{level}") for level, first in levels.items()])
    kept = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in CUBE])
    cube = sums.cube(*CUBE).agg(F.when(kept == "", "total").otherwise(kept).alias("level"), F.sum("n").alias("orders"), F.sum("amount").cast(MONEY).alias("sales"),
                                *[F.sum(f"in_{level}").alias(f"in_{level}") for level in levels])
    customers = F.coalesce(*[F.when(F.col("level") == level, F.col(f"in_{level}")) for level in levels])
    return cube.select("level", "city", F.date_format("month", "yyyy-MM").alias("month"), slot_label(F.col("time_slot")).alias("time_slot"), "orders", "sales", customers.alias("customers"))


SALES_CUBE_SQL = f"""
WITH slots AS (
  SELECT city, strftime(order_date, '%Y-%m') AS month, CAST(substr({S.clock_text('order_time')}, 1, 2) AS INTEGER) // 2 * 2 AS hour, total_amount, customer_id
  FROM food_orders JOIN restaurants USING (restaurant_id)),
named AS (SELECT *, CASE WHEN hour IS NOT NULL THEN printf('%02d:00 - %02d:00', hour, (hour + 2) % 24) END AS time_slot FROM slots)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(time_slot) = 0 THEN 'time_slot' END), ''), 'total') AS level,
       city, month, time_slot, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales, count(DISTINCT customer_id) AS customers
FROM named GROUP BY CUBE (city, month, time_slot)
"""


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, sales and customers of each calendar month."""
    return orders.groupBy(month_key().alias("month")).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast(MONEY).alias("total_sales"),
                                                          F.count_distinct("customer_id").alias("customers"))


MONTHLY_SALES_COLUMNS = "total_orders long, total_sales decimal(22,2), customers long, refreshed boolean, month string"


def load_monthly_sales(orders: DataFrame, path: str) -> None:
    """Writes the monthly table anew, a partition for each month."""
    monthly_sales(orders).withColumn("refreshed", F.lit(False)).write.mode("overwrite").partitionBy("month").parquet(path)


def refresh_monthly_sales(orders: DataFrame, new: DataFrame, path: str) -> None:
    """Rewrites the months of a monthly table that new orders fall in; orders holds old and new ones.

    Distinct customers cannot be added up, so those months are counted again, and
    no others.  Running it twice with the same orders changes nothing.
    """
    touched = new.select(month_key().alias("month")).distinct()
    again = orders.join(touched, month_key() == F.col("month"), "left_semi")
    (monthly_sales(again).withColumn("refreshed", F.lit(True)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


MONTHLY_SALES_REFRESH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales, count(DISTINCT customer_id) AS customers,
       bool_or(coalesce(order_id >= (SELECT min(order_id) FROM food_orders WHERE order_date >= DATE '2024-10-01'), false)) AS refreshed
FROM food_orders GROUP BY 1
"""
