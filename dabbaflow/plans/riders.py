"""Rider and delivery reports: durations, mean times, ratings, earnings, load."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock_seconds, clock_text, elapsed_seconds, rating, round_div
from ..operators import global_ranks
from . import sqltext as S
from .common import matched_rows, minute_hundredths, month_key, order_delivery_pairs


def delivery_durations(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Minutes from order to hand-over for every matched (order, delivery row) pair, any status."""
    pairs = matched_rows(orders, deliveries, ["order_time"], ["delivery_time"])
    el = elapsed_seconds(clock_seconds(F.col("order_time")), clock_seconds(F.col("delivery_time")))
    return pairs.select(clock_text(F.col("delivery_time")).alias("delivery_time"),
                        clock_text(F.col("order_time")).alias("order_time"),
                        round_div(el, F.lit(60), 4, 16).alias("rider_time_taken_minutes"))


DELIVERY_DURATIONS_SQL = f"""
SELECT {S.clock_text('d.delivery_time')} AS delivery_time, {S.clock_text('o.order_time')} AS order_time,
       {S.round_div(S.elapsed('o.order_time', 'd.delivery_time'), '60', 4, 16)} AS rider_time_taken_minutes
FROM food_orders o JOIN deliveries d ON o.order_id = d.order_id
"""


def rider_average_time(orders: DataFrame, deliveries: DataFrame, riders: DataFrame) -> DataFrame:
    """Each known rider's mean delivery minutes over Delivered pairs, rounded once to 2 places."""
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=True)
    per = pairs.groupBy("rider_id").agg(F.sum("elapsed").alias("s"), F.count("elapsed").alias("c"))
    return (per.join(riders.select("rider_id", "rider_name"), "rider_id")
            .select("rider_id", "rider_name", round_div(F.col("s"), F.col("c") * 60, 2, 20).alias("riders_avg_time_taken")))


RIDER_AVERAGE_TIME_SQL = f"""
SELECT r.rider_id, r.rider_name,
       {S.round_div('sum(' + S.elapsed('o.order_time', 'd.delivery_time') + ')', '60 * count(' + S.elapsed('o.order_time', 'd.delivery_time') + ')', 2, 20)} AS riders_avg_time_taken
FROM food_orders o JOIN deliveries d ON o.order_id = d.order_id JOIN riders r ON d.rider_id = r.rider_id
WHERE {S.delivered('d.delivery_status')}
GROUP BY r.rider_id, r.rider_name
"""


def _rated(orders: DataFrame, deliveries: DataFrame, fast: int, slow: int) -> DataFrame:
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=True)
    minutes = round_div(F.col("elapsed"), F.lit(60), 2, 20)
    return pairs.select("rider_id", rating(minutes, fast, slow).alias("ratings"))


def delivery_ratings(orders: DataFrame, deliveries: DataFrame, fast: int = 15, slow: int = 20) -> DataFrame:
    """Delivered pairs per star rating over all riders (pairs with a known rider)."""
    return _rated(orders, deliveries, fast, slow).groupBy("ratings").agg(F.count("rider_id").alias("riders_count"))


def rider_ratings_per_rider(orders: DataFrame, deliveries: DataFrame, fast: int = 15, slow: int = 20) -> DataFrame:
    """Delivered pairs per rider and star rating."""
    return (_rated(orders, deliveries, fast, slow).where(F.col("rider_id").isNotNull())
            .groupBy("rider_id", "ratings").agg(F.count(F.lit(1)).alias("deliveries")))


_SQL_MIN2 = S.round_div(S.elapsed("o.order_time", "d.delivery_time"), "60", 2, 20)
_SQL_RATED = f"""
  SELECT d.rider_id, CASE WHEN m < 15 THEN '5-star' WHEN m BETWEEN 15 AND 20 THEN '4-star' ELSE '3-star' END AS ratings
  FROM (SELECT d.rider_id, {_SQL_MIN2} AS m FROM food_orders o JOIN deliveries d ON o.order_id = d.order_id
        WHERE {S.delivered('d.delivery_status')}) d"""

DELIVERY_RATINGS_SQL = f"SELECT ratings, count(rider_id) AS riders_count FROM ({_SQL_RATED}) GROUP BY ratings"
RIDER_RATINGS_PER_RIDER_SQL = (f"SELECT rider_id, ratings, count(*) AS deliveries FROM ({_SQL_RATED}) "
                               "WHERE rider_id IS NOT NULL GROUP BY 1, 2")


def rider_efficiency(orders: DataFrame, deliveries: DataFrame, extremes_only: bool = False) -> DataFrame:
    """Mean of per-delivery minutes (each rounded to 2 places) per rider id, ranked both ways.

    Riders are not looked up, so unknown and missing rider ids are kept.  The
    ranks come from a histogram of the rounded means, so the ranking step
    holds one row per distinct mean rather than one per rider: a mean lies in
    0..1440 minutes at 2 places, so the histogram never exceeds 144,001 rows
    however many riders there are.
    """
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=True)
    per = (pairs.groupBy("rider_id")
           .agg(F.sum(minute_hundredths(F.col("elapsed"))).alias("s"), F.count("elapsed").alias("c"))
           .select("rider_id", round_div(F.col("s"), F.col("c") * 100, 2, 20).alias("avg_taken_time")))
    ranked = global_ranks(per, "avg_taken_time", [("fastest_rank", False, True), ("slowest_rank", True, False)])
    if extremes_only:
        ranked = ranked.where((F.col("fastest_rank") == 1) | (F.col("slowest_rank") == 1))
    return ranked.select("rider_id", "avg_taken_time", "fastest_rank", "slowest_rank")


_SQL_EFFICIENCY = f"""
SELECT rider_id, avg_taken_time,
       CAST(rank() OVER (ORDER BY avg_taken_time ASC NULLS FIRST) AS INTEGER) AS fastest_rank,
       CAST(rank() OVER (ORDER BY avg_taken_time DESC NULLS LAST) AS INTEGER) AS slowest_rank
FROM (
  SELECT rider_id, {S.round_div('sum(h)', '100 * count(h)', 2, 20)} AS avg_taken_time FROM (
    SELECT d.rider_id, (2 * {S.elapsed('o.order_time', 'd.delivery_time')} * 100 + 60) // 120 AS h
    FROM food_orders o JOIN deliveries d ON o.order_id = d.order_id WHERE {S.delivered('d.delivery_status')})
  GROUP BY rider_id)
"""
RIDER_EFFICIENCY_SQL = _SQL_EFFICIENCY
RIDER_EFFICIENCY_EXTREMES_SQL = f"SELECT * FROM ({_SQL_EFFICIENCY}) WHERE fastest_rank = 1 OR slowest_rank = 1"


def _earning(rate: Decimal):
    return F.round(F.col("total_amount") * F.lit(rate), 2)


def rider_monthly_earnings(orders: DataFrame, deliveries: DataFrame, riders: DataFrame,
                           rate: Decimal = Decimal("0.08")) -> DataFrame:
    """Each known rider's pay per order month ('MM-yy'): `rate` of each order, rounded per order.

    Deliveries of any status are paid, and a repeated delivery row is paid again.
    """
    pairs = matched_rows(orders, deliveries, ["total_amount", F.date_format("order_date", "MM-yy").alias("month_name")], ["rider_id"])
    per = pairs.groupBy("rider_id", "month_name").agg(F.sum(_earning(rate)).alias("e"))
    return (per.join(riders.select("rider_id", "rider_name"), "rider_id")
            .select("rider_id", "rider_name", "month_name",
                    F.round(F.col("e"), 2).cast(T.DecimalType(26, 2)).alias("ind_rider_earnings"))
            .orderBy("rider_id", "month_name"))


RIDER_MONTHLY_EARNINGS_SQL = """
SELECT r.rider_id, r.rider_name, strftime(o.order_date, '%m-%y') AS month_name,
       CAST(round(sum(round(o.total_amount * 0.08, 2)), 2) AS DECIMAL(26,2)) AS ind_rider_earnings
FROM deliveries d JOIN riders r ON d.rider_id = r.rider_id JOIN food_orders o ON d.order_id = o.order_id
GROUP BY 1, 2, 3 ORDER BY r.rider_id
"""


def rider_monthly_scorecard(orders: DataFrame, deliveries: DataFrame, riders: DataFrame,
                            rate: Decimal = Decimal("0.08")) -> DataFrame:
    """Per known rider and order month ('yyyy-MM'): attempts, delivered, earnings, mean minutes."""
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=False,
                                 order_cols=("total_amount", "order_date"))
    per = pairs.groupBy("rider_id", month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("is_delivered")).alias("delivered"),
        F.sum(_earning(rate)).alias("e"),
        F.sum(F.when(F.col("is_delivered"), F.col("elapsed"))).alias("s"),
        F.count(F.when(F.col("is_delivered"), F.col("elapsed"))).alias("c"))
    return (per.join(riders.select("rider_id", "rider_name"), "rider_id")
            .select("rider_id", "rider_name", "month", "attempts", "delivered",
                    F.coalesce(F.col("e"), F.lit(0)).cast(T.DecimalType(26, 2)).alias("earnings"),
                    round_div(F.col("s"), F.col("c") * 60, 2, 20).alias("avg_minutes")))


RIDER_MONTHLY_SCORECARD_SQL = f"""
SELECT r.rider_id, r.rider_name, strftime(o.order_date, '%Y-%m') AS month, count(*) AS attempts,
       count(*) FILTER (WHERE {S.delivered('d.delivery_status')}) AS delivered,
       CAST(coalesce(sum(round(o.total_amount * 0.08, 2)), 0) AS DECIMAL(26,2)) AS earnings,
       {S.round_div(f"sum(CASE WHEN {S.delivered('d.delivery_status')} THEN {S.elapsed('o.order_time', 'd.delivery_time')} END)",
                    f"60 * count(CASE WHEN {S.delivered('d.delivery_status')} THEN {S.elapsed('o.order_time', 'd.delivery_time')} END)", 2, 20)} AS avg_minutes
FROM deliveries d JOIN riders r ON d.rider_id = r.rider_id JOIN food_orders o ON d.order_id = o.order_id
GROUP BY 1, 2, 3
"""


def rider_daily_load(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per rider and order date: attempts, delivered attempts and distinct restaurants served."""
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=False, order_cols=("order_date", "restaurant_id"))
    return (pairs.where(F.col("rider_id").isNotNull())
            .groupBy("rider_id", "order_date")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("is_delivered")).alias("delivered"),
                 F.count_distinct("restaurant_id").alias("restaurants")))


RIDER_DAILY_LOAD_SQL = f"""
SELECT d.rider_id, o.order_date, count(*) AS attempts,
       count(*) FILTER (WHERE {S.delivered('d.delivery_status')}) AS delivered,
       count(DISTINCT o.restaurant_id) AS restaurants
FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id
WHERE d.rider_id IS NOT NULL GROUP BY 1, 2
"""


def approx_delivery_minute_quantiles(orders: DataFrame, deliveries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per rider.

    Uses Spark's mergeable quantile summaries, so each rider's values are
    never gathered in one place; rank error is at most n / accuracy.
    """
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=True)
    minutes = (F.col("elapsed") / F.lit(60.0)).alias("m")
    per = (pairs.where(F.col("rider_id").isNotNull()).select("rider_id", minutes)
           .where(F.col("m").isNotNull())
           .groupBy("rider_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("m", [0.5, 0.9], accuracy).alias("q")))
    return per.select("rider_id", "n", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


def rider_shift_overlap(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rider-days on which a rider carried orders whose delivery spans overlap, to spot double booking.

    A Delivered row spans from its order's time to its hand-over (across
    midnight when earlier on the clock); two spans of different orders
    overlap when each starts before the other ends.  Rather than pairing
    deliveries, a sweep does it exactly: rows are folded per start second,
    a window per rider and day, with what one row a day carries on from the
    days beside it, gives each second the latest end of earlier starts and
    the next later start, and an order overlaps some other order exactly when an earlier span
    ends after it starts, a later one starts before it ends, or another
    order starts in the same second and both have length.  Returns rider-days
    with at least one overlap: orders carried and orders involved.
    """
    pairs = order_delivery_pairs(orders, deliveries, delivered_only=True, order_cols=("order_date",))
    start = F.unix_date("order_date").cast("long") * 86_400 + F.col("order_seconds")
    # All spans of one order start together and nest, so the longest stands for them all.
    spans = (pairs.where(F.col("rider_id").isNotNull() & F.col("elapsed").isNotNull())
             .groupBy("rider_id", "order_id")
             .agg(F.first("order_date").alias("order_date"), F.first(start).alias("s"), F.max(start + F.col("elapsed")).alias("e")))
    day = ["rider_id", "order_date"]
    per_second = spans.groupBy("rider_id", "s").agg(
        F.max("e").alias("second_end"), F.count_if(F.col("e") > F.col("s")).alias("open_orders"))
    per_second = per_second.withColumn("day", F.expr("s div 86400"))
    by_day = Window.partitionBy("_rider").orderBy("_day")
    days = per_second.groupBy(F.col("rider_id").alias("_rider"), F.col("day").alias("_day")).agg(F.min("s").alias("first"), F.max("second_end").alias("last"))
    days = days.select("_rider", "_day", F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("end_before"),
                       F.lead("first").over(by_day).alias("start_after"))
    w = Window.partitionBy("rider_id", "day").orderBy("s")
    in_day = per_second.withColumns({"end_today": F.max("second_end").over(w.rowsBetween(Window.unboundedPreceding, -1)), "start_today": F.lead("s").over(w)})
    swept = in_day.join(days, (F.col("rider_id") == F.col("_rider")) & (F.col("day") == F.col("_day"))).select(
        "rider_id", "s", "open_orders", F.greatest("end_today", "end_before").alias("prior_end"), F.coalesce("start_today", "start_after").alias("next_start"))
    involved = (F.coalesce(F.col("prior_end") > F.col("s"), F.lit(False))
                | F.coalesce(F.col("next_start") < F.col("e"), F.lit(False))
                | ((F.col("e") > F.col("s")) & (F.col("open_orders") >= 2)))
    out = (spans.join(swept, ["rider_id", "s"]).groupBy(*day)
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(involved).alias("overlapping_orders")))
    return out.where(F.col("overlapping_orders") > 0)


# Brute force: every pair of spans of one rider is compared, in seconds since a fixed day.
RIDER_SHIFT_OVERLAP_SQL = f"""
WITH spans AS (
  SELECT DISTINCT d.rider_id, o.order_date, o.order_id, (o.order_date - DATE '2000-01-01') * 86400 + {S.clock_seconds('o.order_time')} AS s,
         (o.order_date - DATE '2000-01-01') * 86400 + {S.clock_seconds('o.order_time')} + {S.elapsed('o.order_time', 'd.delivery_time')} AS e
  FROM food_orders o JOIN deliveries d ON o.order_id = d.order_id
  WHERE {S.delivered('d.delivery_status')} AND d.rider_id IS NOT NULL
    AND {S.elapsed('o.order_time', 'd.delivery_time')} IS NOT NULL),
hit AS (
  SELECT DISTINCT a.rider_id, a.order_date, a.order_id FROM spans a JOIN spans b
    ON a.rider_id = b.rider_id AND a.order_id <> b.order_id
   AND b.s < a.e AND a.s < b.e)
SELECT p.rider_id, p.order_date, count(DISTINCT p.order_id) AS orders, count(DISTINCT h.order_id) AS overlapping_orders
FROM spans p LEFT JOIN hit h ON p.rider_id = h.rider_id AND p.order_date = h.order_date AND p.order_id = h.order_id
GROUP BY p.rider_id, p.order_date HAVING count(DISTINCT h.order_id) > 0
"""
