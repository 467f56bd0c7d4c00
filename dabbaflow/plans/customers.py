"""Customer reports: favourite dishes, order value, spend, churn, segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import normal_text, percent, round_div, segment
from ..operators import not_in_flags, top_distinct_values
from . import sqltext as S
from .common import in_year, month_key


def _as_of(as_of):
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def customer_top_dishes(customers: DataFrame, orders: DataFrame, customer_name: str = "Arjun Mehta",
                        as_of=None, years: int = 3, n: int = 5) -> DataFrame:
    """Dishes most ordered by customers of one name since `years` before `as_of`.

    The name matches ignoring letter case and accents (spaces count), and all
    namesakes pool together.  Dishes whose order count is among the `n`
    highest distinct counts are kept, so ties can return more than n rows.
    """
    named = customers.where(F.collate(F.col("customer_name"), "UNICODE_CI_AI") == F.lit(customer_name))
    since = F.add_months(_as_of(as_of), -12 * years)
    counts = (orders.where(F.col("order_date") >= since)
              .join(named.select("customer_id"), "customer_id")
              .groupBy("order_item").agg(F.count(F.lit(1)).alias("mostly_ordered")))
    return top_distinct_values(counts, "mostly_ordered", n).select("order_item", "mostly_ordered")


def _top_dishes_sql(years: int) -> str:
    return f"""
WITH counts AS (
  SELECT o.order_item, count(*) AS mostly_ordered
  FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE lower(strip_accents(c.customer_name)) = lower(strip_accents('Arjun Mehta'))
    AND o.order_date >= CURRENT_DATE - INTERVAL {years} YEAR
  GROUP BY o.order_item)
SELECT order_item, mostly_ordered FROM (
  SELECT *, dense_rank() OVER (ORDER BY mostly_ordered DESC) AS r FROM counts) WHERE r <= 5
"""


CUSTOMER_TOP_DISHES_SQL = _top_dishes_sql(3)
CUSTOMER_TOP_DISHES_LAST_YEAR_SQL = _top_dishes_sql(1)


def _per_customer(orders: DataFrame) -> DataFrame:
    """Orders folded to one row per customer id before any dimension join."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").alias("spend"),
        F.count("total_amount").alias("n_amounts"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def frequent_customer_aov(customers: DataFrame, orders: DataFrame, more_than: int = 750,
                          by_id: bool = False) -> DataFrame:
    """Mean order value, to whole rupees, of names (or ids) with more than `more_than` orders.

    Orders with an unknown amount count as orders but stay out of the mean.
    """
    per = _per_customer(orders).join(customers.select("customer_id", "customer_name"), "customer_id")
    keys = ["customer_id", "customer_name"] if by_id else ["customer_name"]
    grouped = per.groupBy(*keys).agg(F.sum("n_orders").alias("n_orders"), F.sum("spend").alias("spend"),
                                     F.sum("n_amounts").alias("n_amounts"))
    return (grouped.where(F.col("n_orders") > more_than)
            .select(*keys, round_div(F.col("spend"), F.col("n_amounts"), 0, 22, numerator_scale=2)
                    .alias("avg_order_value")))


def _aov_sql(keys: str) -> str:
    return f"""
SELECT {keys}, {S.round_div(S.cents('sum(o.total_amount)'), '100 * count(o.total_amount)', 0, 22)} AS avg_order_value
FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY {keys} HAVING count(*) > 750
"""


FREQUENT_CUSTOMER_AOV_SQL = _aov_sql("c.customer_name")
FREQUENT_CUSTOMER_AOV_BY_ID_SQL = _aov_sql("c.customer_id, c.customer_name")


def high_value_customers(customers: DataFrame, orders: DataFrame, more_than: int = 100000,
                         by_id: bool = False) -> DataFrame:
    """Names (or ids) whose total spend is strictly above `more_than` rupees."""
    per = _per_customer(orders).join(customers.select("customer_id", "customer_name"), "customer_id")
    keys = ["customer_id", "customer_name"] if by_id else ["customer_name"]
    total = per.groupBy(*keys).agg(F.sum("spend").cast(T.DecimalType(22, 2)).alias("total_order_amount"))
    return total.where(F.col("total_order_amount") > F.lit(more_than))


def _high_value_sql(keys: str) -> str:
    return f"""
SELECT {keys}, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_order_amount
FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY {keys} HAVING sum(o.total_amount) > 100000
"""


HIGH_VALUE_CUSTOMERS_SQL = _high_value_sql("c.customer_name")
HIGH_VALUE_CUSTOMERS_BY_ID_SQL = _high_value_sql("c.customer_id, c.customer_name")


def _year_flags(orders: DataFrame, active_year: int, inactive_year: int) -> DataFrame:
    a, b = in_year("order_date", active_year), in_year("order_date", inactive_year)
    return (orders.where(a | b).select("customer_id", a.alias("a"), b.alias("b"))
            .groupBy("customer_id").agg(F.max("a").alias("in_active"), F.max("b").alias("in_inactive")))


def lapsed_customers(orders: DataFrame, active_year: int = 2023, inactive_year: int = 2024) -> DataFrame:
    """Customers of `active_year` that are `NOT IN` the customers of `inactive_year`.

    Follows SQL: one order without a customer in the second year empties the
    result, and a missing customer of the first year shows only when the
    second year has no orders at all.
    """
    flags = _year_flags(orders, active_year, inactive_year)
    second = orders.where(in_year("order_date", inactive_year))
    return not_in_flags(flags, "customer_id", "in_active", "in_inactive", right_rows=second)


LAPSED_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM food_orders
WHERE year(order_date) = 2023
  AND customer_id NOT IN (SELECT customer_id FROM food_orders WHERE year(order_date) = 2024)
"""


def lapsed_customers_null_safe(orders: DataFrame, active_year: int = 2023, inactive_year: int = 2024) -> DataFrame:
    """Customers with orders in `active_year` and none in `inactive_year`, unknown customers ignored."""
    flags = _year_flags(orders.where(F.col("customer_id").isNotNull()), active_year, inactive_year)
    return flags.where(F.col("in_active") & ~F.col("in_inactive")).select("customer_id")


LAPSED_CUSTOMERS_NULL_SAFE_SQL = """
SELECT DISTINCT customer_id FROM food_orders
WHERE year(order_date) = 2023 AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM food_orders WHERE year(order_date) = 2024 AND customer_id IS NOT NULL)
"""


def _gold(spend_col: str, orders: DataFrame):
    """spend > mean single-order amount, compared exactly as spend * count > sum."""
    totals = orders.agg(F.struct(F.sum("total_amount").alias("s"), F.count("total_amount").alias("c"))).scalar()
    return F.coalesce(F.col(spend_col) * totals["c"] > totals["s"], F.lit(False))


def customer_segments(orders: DataFrame) -> DataFrame:
    """Gold and Silver customers, split by total spend against the mean order amount.

    Gold means a customer's total spend exceeds the mean of a single order;
    orders and spend are summed per segment.
    """
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"),
                                            F.sum("total_amount").alias("total_spent"))
    return (per.withColumn("customer_type", segment(_gold("total_spent", orders)))
            .groupBy("customer_type")
            .agg(F.sum("total_orders").alias("orders"), F.sum("total_spent").alias("expense"))
            .select("customer_type", F.col("orders").cast("long"), F.col("expense").cast(T.DecimalType(32, 2))))


CUSTOMER_SEGMENTS_SQL = """
WITH per AS (
  SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_spent FROM food_orders GROUP BY customer_id)
SELECT CASE WHEN coalesce(total_spent * (SELECT count(total_amount) FROM food_orders)
                          > (SELECT sum(total_amount) FROM food_orders), false) THEN 'Gold' ELSE 'Silver' END AS customer_type,
       CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(total_spent) AS DECIMAL(32,2)) AS expense
FROM per GROUP BY 1
"""


def customer_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time order count and revenue of every known customer with orders."""
    per = _per_customer(orders)
    return (per.join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", F.col("n_orders").alias("cnt_of_orders"),
                    F.col("spend").cast(T.DecimalType(22, 2)).alias("total_revenue")))


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT o.customer_id, c.customer_name, count(o.order_id) AS cnt_of_orders,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM food_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.customer_name
"""


def customer_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer: lifetime orders, spend, first and last order, segment."""
    per = _per_customer(orders)
    prof = customers.select("customer_id", "customer_name").join(per, "customer_id", "left")
    return prof.select(
        "customer_id", "customer_name",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("orders"),
        F.col("spend").cast(T.DecimalType(22, 2)).alias("spend"),
        "first_order", "last_order",
        segment(_gold("spend", orders)).alias("segment"))


CUSTOMER_PROFILE_SQL = """
WITH per AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS spend, min(order_date) AS f, max(order_date) AS l
  FROM food_orders GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, coalesce(per.n, 0) AS orders, CAST(per.spend AS DECIMAL(22,2)) AS spend,
       per.f AS first_order, per.l AS last_order,
       CASE WHEN coalesce(per.spend * (SELECT count(total_amount) FROM food_orders)
                          > (SELECT sum(total_amount) FROM food_orders), false) THEN 'Gold' ELSE 'Silver' END AS segment
FROM customers c LEFT JOIN per ON c.customer_id = per.customer_id
"""


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Names held by two or more accounts once spacing and letter case are ignored."""
    named = customers.where(F.col("customer_name").isNotNull())
    return (named.groupBy(normal_text(F.col("customer_name")).alias("normal_name"))
            .agg(F.count_distinct("customer_id").alias("accounts"),
                 F.count_distinct("customer_name").alias("spellings"))
            .where(F.col("accounts") >= 2))


NAMESAKE_CUSTOMERS_SQL = """
SELECT lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))) AS normal_name,
       count(DISTINCT customer_id) AS accounts, count(DISTINCT customer_name) AS spellings
FROM customers WHERE customer_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def _customer_months(orders: DataFrame) -> DataFrame:
    """(customer, month) pairs with their order count and the customer's first month."""
    cm = (orders.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", month_key().alias("month"))
          .agg(F.count(F.lit(1)).alias("n")))
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month, first-time customers versus customers who ordered in an earlier month."""
    cm = _customer_months(orders)
    return cm.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_customers"),
        F.sum("n").cast("long").alias("orders"))


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH cm AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS month, count(*) AS n
  FROM food_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month > first_month) AS returning_customers, CAST(sum(n) AS BIGINT) AS orders
FROM f GROUP BY month
"""


def _month_index(month: str):
    return F.substring(F.col(month), 1, 4).cast("int") * 12 + F.substring(F.col(month), 6, 2).cast("int")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering n months later."""
    cm = _customer_months(orders)
    active = (cm.select(F.col("first_month").alias("cohort"),
                        (_month_index("month") - _month_index("first_month")).alias("months_since"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size)
            .select("cohort", F.col("months_since").cast("int"), F.col("cohort_size").cast("long"), "active",
                    percent(F.col("active"), F.col("cohort_size")).alias("retention_pct")))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cm AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS month FROM food_orders
  WHERE customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM cm),
a AS (
  SELECT cohort, CAST((CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))
                - (CAST(substr(cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
         count(*) AS active
  FROM f GROUP BY 1, 2),
s AS (SELECT cohort, active AS cohort_size FROM a WHERE months_since = 0)
SELECT a.cohort, a.months_since, s.cohort_size, a.active, {S.percent('a.active', 's.cohort_size')} AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort
"""


def customer_reorder_gap(orders: DataFrame) -> DataFrame:
    """Days between consecutive order days of each known customer, for reminder timing.

    Orders are first folded to distinct (customer, day) pairs, partly on the
    map side, so a company account with thousands of orders reaches the
    per-customer window as at most one row per calendar day.  Returns the
    number of order days, the first and last, the mean gap (exact, rounded
    half up to 2 places), the median gap (interpolated between the two middle
    gaps) and the longest gap.  Gap columns are NULL for one-day customers.
    """
    days = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"), F.sum("gap").alias("gap_sum"), F.count("gap").alias("gaps"),
        F.median("gap").alias("median_gap_days"), F.max("gap").alias("longest_gap_days"))
    return per.select("customer_id", "order_days", "first_order", "last_order",
                      round_div(F.col("gap_sum"), F.col("gaps"), 2, 12).alias("mean_gap_days"),
                      "median_gap_days", "longest_gap_days")


CUSTOMER_REORDER_GAP_SQL = f"""
SELECT customer_id, count(*) AS order_days, min(order_date) AS first_order, max(order_date) AS last_order,
       {S.round_div('sum(gap)', 'count(gap)', 2, 12)} AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, max(gap) AS longest_gap_days
FROM (SELECT customer_id, order_date,
             CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM food_orders WHERE customer_id IS NOT NULL))
GROUP BY customer_id
"""
