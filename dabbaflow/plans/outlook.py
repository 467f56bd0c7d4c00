"""What to expect and what to offer: daily demand per city, restaurants a customer has not tried."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import rank_in_group


def city_demand_forecast(orders: DataFrame, restaurants: DataFrame, start: dt.date = dt.date(2024, 5, 6), days: int = 28,
                         learnt_days: int = 56) -> DataFrame:
    """Expected orders per city and day, from `start` on, for every city with an order before it.

    A city's mean over the last `learnt_days` is spread over the week as all
    orders are.  Where fewer than 0.7 orders a day are expected, most days have
    none; there a quarter less is forecast, which lowers the error on those days.
    """
    past = orders.where(F.col("order_date") < F.lit(start))
    recent = F.col("order_date") >= F.lit(start - dt.timedelta(days=learnt_days))
    per_outlet = past.groupBy("restaurant_id").agg(F.count_if(recent).alias("n"))
    cities = per_outlet.join(restaurants.select("restaurant_id", "city"), "restaurant_id").groupBy("city").agg((F.sum("n") / learnt_days).alias("mean"))
    # seven rows at most
    week = past.where(recent).groupBy(F.dayofweek("order_date").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    week = week.select("weekday", (F.col("n") * 7 / F.sum("n").over(Window.partitionBy())).alias("factor"))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    daily = cities.withColumn("day", ahead).withColumn("weekday", F.dayofweek("day")).join(week, "weekday", "left")
    level = F.col("mean") * F.coalesce("factor", F.lit(0.0))
    return daily.select("city", "day", F.when(level < 0.7, level * 0.75).otherwise(level).alias("forecast"))


def restaurant_recommendations(orders: DataFrame, restaurants: DataFrame, as_of: dt.date = dt.date(2024, 10, 1), n: int = 10) -> DataFrame:
    """Up to n restaurants for each customer: the most ordered ones of the customer's cities that are new to them.

    Whoever tried k restaurants of a city finds n new ones among its first
    n + k, or all there are.  The places of those k are known, so only n others
    are looked up in each city, and the work grows with the orders, not with
    customers times restaurants.
    """
    past = orders.where((F.col("order_date") < F.lit(as_of)) & F.col("customer_id").isNotNull())
    tried = (past.groupBy("customer_id", "restaurant_id").agg(F.count(F.lit(1)).alias("orders"))
             .join(restaurants.where("city IS NOT NULL").select("restaurant_id", "city"), "restaurant_id"))
    # a fraction from the id puts equally popular restaurants in a fixed order
    popular = tried.groupBy("restaurant_id", "city").agg(F.sum("orders").alias("orders")).select(
        "restaurant_id", "city", (F.col("orders") + F.pmod(F.xxhash64("restaurant_id"), F.lit(1_000_000_000)) / 1e9).alias("popularity"))
    tied = Window.partitionBy("city", "place").orderBy("restaurant_id")
    places = rank_in_group(popular, "city", "popularity", "place").withColumn("place", F.col("place") + F.row_number().over(tied) - 1)
    known = tried.select("customer_id", "restaurant_id").join(places.select("restaurant_id", "city", "place"), "restaurant_id")
    known = known.groupBy("customer_id", "city").agg(F.collect_set("place").alias("known"))
    others = F.slice(F.array_except(F.sequence(F.lit(1), F.size("known") + n), "known"), 1, n)
    new = known.select("customer_id", "city", F.explode(others).alias("place")).join(places, ["city", "place"])
    best = Window.partitionBy("customer_id").orderBy(F.col("popularity").desc(), "restaurant_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("customer_id", "rank", "restaurant_id")
