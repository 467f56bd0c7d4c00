"""How customers order over time: meals made of several orders, time to the next order, dishes that follow each other."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock_seconds, round_div
from . import sqltext as S

MONEY = T.DecimalType(22, 2)
DAY, TWO_HOURS = 86_400, 7_200


def customer_order_sessions(orders: DataFrame) -> DataFrame:
    """One row per meal: a customer's orders that each come less than two hours after the one before.

    Orders of one two-hour slot always belong together, so they are summed up
    first.  Only those sums, at most twelve a day, are put in order for each
    customer, however many orders a company account places.
    """
    at = F.unix_date("order_date").cast("long") * DAY + clock_seconds(F.col("order_time"))
    timed = orders.where(F.col("customer_id").isNotNull()).withColumn("at", at).where(F.col("at").isNotNull())
    slots = timed.groupBy("customer_id", F.expr(f"at div {TWO_HOURS}").alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("orders"), F.collect_set("order_item").alias("dishes"),
        F.collect_set("restaurant_id").alias("restaurants"), F.sum("total_amount").alias("amount"))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= TWO_HOURS, F.lit(True))
    sessions = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    distinct = lambda sets: F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("long").alias(sets)
    found = sessions.groupBy("customer_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("orders").alias("orders"), distinct("dishes"), distinct("restaurants"),
        F.sum("amount").cast(MONEY).alias("amount"))
    clock = F.col("first") % DAY
    start_time = F.format_string("%02d:%02d:%02d", F.expr(f"first % {DAY} div 3600"), F.expr(f"first % 3600 div 60"), clock % 60)
    return found.select("customer_id", F.date_from_unix_date(F.expr(f"first div {DAY}").cast("int")).alias("start_date"), start_time.alias("start_time"),
                        round_div(F.col("last") - F.col("first"), F.lit(60), 2, 20).alias("minutes"), "orders", "dishes", "restaurants", "amount")


CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT *, {S.clock_text('order_time')} AS clock, date_diff('second', DATE '1970-01-01', order_date) + {S.clock_seconds('order_time')} AS moment
  FROM food_orders WHERE customer_id IS NOT NULL),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER w >= 7200, true) AS begins FROM timed WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY moment)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY moment) AS session FROM marked)
SELECT customer_id, arg_min(order_date, moment) AS start_date, arg_min(clock, moment) AS start_time, {S.round_div('max(moment) - min(moment)', '60', 2, 20)} AS minutes,
       count(*) AS orders, count(DISTINCT order_item) AS dishes, count(DISTINCT restaurant_id) AS restaurants, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount
FROM numbered GROUP BY customer_id, session
"""


def reorder_survival(orders: DataFrame) -> DataFrame:
    """The chance that a customer has ordered again n days after their first order day (Kaplan-Meier estimate).

    A wait ends on the second order day; customers without one still count as
    waiting until the last day of the table.  Past the first aggregations there
    is one row for each length of wait, so the running product stays small.
    """
    days = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    first_two = days.withColumn("place", F.row_number().over(by_day)).where(F.col("place") <= 2)
    waits = first_two.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max(F.when(F.col("place") == 2, F.col("order_date"))).alias("second"))
    latest = orders.agg(F.max("order_date")).scalar()
    lengths = waits.groupBy(F.date_diff(F.coalesce("second", latest), "first").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("second").alias("reordered"))
    at_least = Window.orderBy(F.col("days").desc())
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(at_least)).where(F.col("reordered") > 0)
    still_waiting = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "reordered", (1 - still_waiting).alias("reorder_chance"))


REORDER_SURVIVAL_SQL = """
WITH days AS (SELECT DISTINCT customer_id, order_date FROM food_orders WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(order_date) AS first FROM days GROUP BY 1),
waits AS (
  SELECT f.customer_id, f.first, min(d.order_date) AS second
  FROM firsts f LEFT JOIN days d ON d.customer_id = f.customer_id AND d.order_date > f.first GROUP BY 1, 2),
lengths AS (SELECT CAST(date_diff('day', first, coalesce(second, (SELECT max(order_date) FROM food_orders))) AS INTEGER) AS days, second IS NOT NULL AS ended FROM waits),
ended AS (SELECT days, count(*) AS reordered FROM lengths WHERE ended GROUP BY 1),
risk AS (SELECT e.days, (SELECT count(*) FROM lengths l WHERE l.days >= e.days) AS at_risk, e.reordered FROM ended e)
SELECT *, 1 - product(1 - reordered / at_risk) OVER (ORDER BY days) AS reorder_chance FROM risk
"""


# more than the days from year 1 to year 9999
DAYS = 2**23


def _count_followers(sequences: list[tuple[int, ...]]):
    """For mapInArrow: how many customers of a partition follow each of the sorted, equally long sequences.

    The sequences form a tree of their beginnings, which all histories of a
    block walk together.  A customer reaches a beginning on the first day that
    completes it, and goes on from there to the first later day with the next dish.
    """
    levels = [sorted({s[:n] for s in sequences}) for n in range(len(sequences[0]) + 1)]
    tree = []
    for starts, longer in zip(levels, levels[1:]):
        branches = Counter(s[:-1] for s in longer)
        tree.append((np.cumsum([0, *(branches[s] for s in starts)]), np.array([s[-1] for s in longer])))
    width = (max(map(max, sequences)) + 1) * DAYS

    def count(batches):
        total = np.zeros(len(sequences), dtype=np.int64)
        # small blocks, as the walk holds a row for each customer and sequence
        for block in (batch.column(0).slice(n, 256) for batch in batches for n in range(0, batch.num_rows, 256)):
            purchases = block.flatten().to_numpy()
            known = purchases < width
            owner = np.repeat(np.arange(len(block)), block.value_lengths().to_numpy())
            bought = np.append(np.sort((owner * width + purchases)[known]), np.iinfo(np.int64).max)
            who, node, day = np.arange(len(block)), np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
            for first, dish in tree:
                branches = first[node + 1] - first[node]
                origin = np.repeat(np.arange(len(node)), branches)
                branch = np.arange(len(origin)) + np.repeat(first[node] - np.cumsum(branches) + branches, branches)
                after = who[origin] * width + dish[branch] * DAYS + day[origin]
                found = bought[np.searchsorted(bought, after, side="right")]
                follows = found // DAYS == after // DAYS
                who, node, day = who[origin[follows]], branch[follows], found[follows] % DAYS
            total += np.bincount(node, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["sequence", "customers"])

    return count


def next_dish_sequences(orders: DataFrame, min_share: str = "0.02", min_customers: int = 10) -> DataFrame:
    """Dishes that many customers order one after another, each on a later day, with how many take the last step.

    Sequences grow by one dish at a time.  Each partition counts who follows the
    longer ones and only these counts are shuffled, so no task gathers the
    histories of all who order a popular dish.  Dishes with too few orders
    cannot be part of a sequence and are left out first, so a customer's history
    holds a bounded number of dishes for each day.  `min_share` is text, so that
    the limit is exact.
    """
    bought = orders.where(F.col("customer_id").isNotNull() & F.col("order_item").isNotNull())
    least = max(math.ceil(Fraction(min_share) * bought.select("customer_id").distinct().count()), min_customers)
    # a dish with too few orders has too few customers as well
    often = bought.groupBy("order_item").count().where(F.col("count") >= least)
    dishes = sorted(r["order_item"] for r in often.collect())
    # a purchase is one number, dish and day; orders without a date come before all others
    dish = F.array_position(F.array(*map(F.lit, dishes)).cast("array<string>"), F.col("order_item"))
    day = F.coalesce(F.unix_date("order_date") + DAYS // 4, F.lit(1))
    history = bought.where(dish > 0).groupBy("customer_id").agg(F.collect_set((dish - 1) * DAYS + day).alias("purchases")).select("purchases").checkpoint()
    found, longer = {}, [(n,) for n in range(len(dishes))]
    while longer:
        counts = history.mapInArrow(_count_followers(longer), "sequence long, customers long").groupBy("sequence").agg(F.sum("customers").alias("customers"))
        frequent = {longer[n]: count for n, count in sorted(map(tuple, counts.where(F.col("customers") >= least).collect()))}
        found |= frequent
        # without any one of its dishes, a sequence has at least as many followers
        endings = defaultdict(list)
        for s in frequent:
            endings[s[:-1]].append(s[-1])
        longer = [(*s, n) for s in frequent for n in endings[s[1:]] if all((*s[:k], *s[k + 1 :], n) in frequent for k in range(len(s)))]
    listed = [([dishes[n] for n in s], count, count / found[s[:-1]]) for s, count in found.items() if len(s) > 1]
    return orders.sparkSession.createDataFrame(listed, "dishes array<string>, customers long, chance double")
