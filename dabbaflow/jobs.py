"""One entry point per report: `job(spark, table_folder) -> DataFrame`.

Each entry binds the tables of an export folder and runs its report with
the default parameters.  Reports that write tables put them under the
session's shared folder (see `session.shared_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .plans import customers as C
from .plans import demand as D
from .plans import facts as X
from .plans import habits as H
from .plans import models as M
from .plans import networks as N
from .plans import operations as O
from .plans import outlook as L
from .plans import quality as Q
from .plans import restaurants as R
from .plans import riders as V
from .session import work_folder
from .sources import load_tables, read_source_csv, read_table, write_source_csv


def customer_top_dishes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.customer_top_dishes(t.customers, t.orders)


def customer_top_dishes_last_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.customer_top_dishes(t.customers, t.orders, years=1)


def frequent_customer_aov(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.frequent_customer_aov(t.customers, t.orders)


def frequent_customer_aov_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.frequent_customer_aov(t.customers, t.orders, by_id=True)


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.high_value_customers(t.customers, t.orders)


def high_value_customers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.high_value_customers(t.customers, t.orders, by_id=True)


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.lapsed_customers(load_tables(spark, folder).orders)


def lapsed_customers_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return C.lapsed_customers_null_safe(load_tables(spark, folder).orders)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_segments(load_tables(spark, folder).orders)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.customer_lifetime_value(t.customers, t.orders)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.customer_profile(t.customers, t.orders)


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.namesake_customers(load_tables(spark, folder).customers)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return C.new_vs_returning_monthly(load_tables(spark, folder).orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_cohort_retention(load_tables(spark, folder).orders)


def undelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.undelivered_orders(t.orders, t.deliveries, t.restaurants)


def undelivered_orders_incl_failed(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.undelivered_orders(t.orders, t.deliveries, t.restaurants, include_failed=True)


def undelivered_orders_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.undelivered_orders_by_id(t.orders, t.deliveries, t.restaurants)


def restaurant_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_revenue_rank(t.orders, t.restaurants)


def restaurant_revenue_rank_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_revenue_rank(t.orders, t.restaurants, by_id=True)


def restaurant_revenue_rank_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_revenue_rank(t.orders, t.restaurants, year=2023)


def city_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.city_revenue_rank(t.orders, t.restaurants)


def restaurant_yoy_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_yoy_revenue(load_tables(spark, folder).orders)


def top_dish_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.top_dish_by_city(t.orders, t.restaurants)


def restaurant_weekday_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_weekday_orders(load_tables(spark, folder).orders)


def restaurant_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_peak_day(load_tables(spark, folder).orders)


def restaurant_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_repeat_rate(load_tables(spark, folder).orders)


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.cancellation_rates(t.orders, t.deliveries)


def cancellation_rates_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.cancellation_rates(t.orders, t.deliveries, denominator="orders")


def restaurant_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_growth(t.orders, t.deliveries, t.restaurants)


def restaurant_growth_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_growth(t.orders, t.deliveries, t.restaurants, by_id=True)


def restaurant_growth_since_first(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_growth(t.orders, t.deliveries, t.restaurants, baseline="first")


def restaurant_growth_compact(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_growth_compact(t.orders, t.deliveries, t.restaurants)


def restaurant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_scorecard(t.orders, t.deliveries, t.restaurants)


def restaurant_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_city_variants(load_tables(spark, folder).restaurants)


def order_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    return D.order_time_slots(load_tables(spark, folder).orders)


def order_time_slots_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return D.order_time_slots_rounded(load_tables(spark, folder).orders)


def order_time_slots_floor(spark: SparkSession, folder: str) -> DataFrame:
    return D.order_time_slots_rounded(load_tables(spark, folder).orders, mode="floor")


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekday_hour_demand(load_tables(spark, folder).orders)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.monthly_sales_trend(load_tables(spark, folder).orders)


def daily_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_order_summary(load_tables(spark, folder).orders)


def dish_season_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.dish_season_counts(load_tables(spark, folder).orders)


def seasonal_top_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return D.seasonal_top_dishes(load_tables(spark, folder).orders)


def peak_slot_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return D.peak_slot_by_city(t.orders, t.restaurants)


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_arriving_orders(load_tables(spark, folder).orders)


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.delivery_durations(t.orders, t.deliveries)


def rider_average_time(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_average_time(t.orders, t.deliveries, t.riders)


def delivery_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.delivery_ratings(t.orders, t.deliveries)


def rider_ratings_per_rider(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_ratings_per_rider(t.orders, t.deliveries)


def rider_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_efficiency(t.orders, t.deliveries)


def rider_efficiency_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_efficiency(t.orders, t.deliveries, extremes_only=True)


def rider_monthly_earnings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_monthly_earnings(t.orders, t.deliveries, t.riders)


def rider_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_monthly_scorecard(t.orders, t.deliveries, t.riders)


def rider_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_daily_load(t.orders, t.deliveries)


def approx_delivery_minute_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.approx_delivery_minute_quantiles(t.orders, t.deliveries)


def delivery_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.delivery_status_summary(load_tables(spark, folder).deliveries)


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.delivery_duplicates(load_tables(spark, folder).deliveries)


def reference_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reference_integrity_check(load_tables(spark, folder))


# ---------------------------------------------------------------- facts, KPIs, estimates

def city_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.city_monthly_kpis(t.orders, t.deliveries, t.restaurants)


def approx_distinct_customers_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.approx_distinct_customers_by_city_month(t.orders, t.restaurants)


def approx_heavy_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_heavy_dishes(load_tables(spark, folder).orders)


def customer_reorder_gap(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_reorder_gap(load_tables(spark, folder).orders)


def restaurant_dish_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.restaurant_dish_mix(t.orders, t.restaurants)


def city_alias_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return R.city_alias_revenue(t.orders, t.restaurants)


def rider_shift_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return V.rider_shift_overlap(t.orders, t.deliveries)


def rider_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.rider_idle_time(t.orders, t.deliveries)


def city_peak_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.city_peak_open_orders(t.orders, t.deliveries, t.restaurants)


def orders_outside_hours(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.orders_outside_hours(t.orders, t.restaurants)


def dish_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return O.dish_pair_affinity(load_tables(spark, folder).orders)


def city_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return L.city_demand_forecast(t.orders, t.restaurants)


def restaurant_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return L.restaurant_recommendations(t.orders, t.restaurants)


def restaurant_communities(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return N.restaurant_communities(t.orders, t.restaurants)


def similar_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return N.similar_customer_accounts(load_tables(spark, folder).customers)


def reorder_survival(spark: SparkSession, folder: str) -> DataFrame:
    return H.reorder_survival(load_tables(spark, folder).orders)


def next_dish_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return H.next_dish_sequences(load_tables(spark, folder).orders)


def customer_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return H.customer_order_sessions(load_tables(spark, folder).orders)


def order_last_handover(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.order_last_handover(t.orders, t.deliveries, t.restaurants)


def restaurant_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.restaurant_order_anomalies(load_tables(spark, folder).orders)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return D.sales_cube(t.orders, t.restaurants)


def monthly_sales_refresh(spark: SparkSession, folder: str, new_from: str = "2024-10-01") -> DataFrame:
    """Load a monthly table with the orders that arrived before the first one of `new_from`, then refresh it with the others."""
    path = work_folder(spark, "monthly_sales_refresh", folder) + "/table"
    orders = load_tables(spark, folder).orders
    first_new = orders.where(F.col("order_date") >= F.lit(new_from).cast("date")).agg(F.min("order_id")).first()[0]
    is_new = F.lit(False) if first_new is None else F.col("order_id") >= first_new
    D.load_monthly_sales(orders.where(~is_new), path)
    D.refresh_monthly_sales(orders, orders.where(is_new), path)
    return spark.read.schema(D.MONTHLY_SALES_COLUMNS).parquet(path).select("month", "total_orders", "total_sales", "customers", "refreshed")


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Settle every order's attempts, write the outcomes as a table, and read it back."""
    out = work_folder(spark, "order_outcomes", folder) + "/table"
    t = load_tables(spark, folder)
    O.order_outcomes(t.orders, t.deliveries).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_delivery_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide fact table, write it partitioned by order month, and read it back."""
    out = work_folder(spark, "order_delivery_facts", folder) + "/table"
    X.write_order_delivery_facts(X.order_delivery_facts(load_tables(spark, folder)), out)
    return spark.read.parquet(out).select(*X.FACT_COLUMNS)


# ---------------------------------------------------------------- curated tables

def _write_flags(curated: DataFrame, path: str) -> None:
    Q.time_flag_counts(curated).coalesce(1).write.mode("overwrite").json(path)


def curate_food_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated orders table (Parquet by order month) and its time-flag counts."""
    out = work_folder(spark, "curated_food_orders", folder)
    curated = Q.curate_orders(read_table(spark, folder, "food_orders"))
    (curated.withColumn("order_month", F.date_format("order_date", "yyyy-MM")).hint("rebalance", "order_month")
     .write.mode("overwrite").partitionBy("order_month").parquet(out + "/table"))
    table = spark.read.parquet(out + "/table").select(*Q.CURATED_ORDER_COLUMNS)
    _write_flags(table, out + "/time_flags")
    return table


def curate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated curated deliveries table and how many repeated rows were removed."""
    out = work_folder(spark, "curated_deliveries", folder)
    raw = read_table(spark, folder, "deliveries")
    Q.curate_delivery_rows(raw).write.mode("overwrite").parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    removed = raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows", (F.col("raw_rows") - table.agg(F.count(F.lit(1))).scalar()).alias("repeated_rows_removed"))
    removed.coalesce(1).write.mode("overwrite").json(out + "/repeats")
    _write_flags(table, out + "/time_flags")
    return table


# ---------------------------------------------------------------- CSV exchange

def restaurants_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export restaurants as source-format CSV and read the copy back."""
    path = work_folder(spark, "restaurants_csv", folder)
    write_source_csv(read_table(spark, folder, "restaurants"), schemas.RESTAURANTS, path)
    return read_source_csv(spark, path, schemas.RESTAURANTS)


RESTAURANTS_CSV_ROUNDTRIP_SQL = "SELECT restaurant_id, restaurant_name, city, opening_hours FROM restaurants"


def dimension_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export customers and riders as source-format CSV and read both copies back."""
    base = work_folder(spark, "dimension_csv", folder)
    parts = []
    for name, schema, cols in (("customers", schemas.CUSTOMERS, ("customer_id", "customer_name", "reg_date")),
                               ("riders", schemas.RIDERS, ("rider_id", "rider_name", "sign_up"))):
        write_source_csv(read_table(spark, folder, name), schema, f"{base}/{name}")
        back = read_source_csv(spark, f"{base}/{name}", schema)
        parts.append(back.select(F.lit(name).alias("source"), F.col(cols[0]).alias("id"),
                                 F.col(cols[1]).alias("name"), F.col(cols[2]).alias("day")))
    return parts[0].unionByName(parts[1])


DIMENSION_CSV_ROUNDTRIP_SQL = """
SELECT 'customers' AS source, customer_id AS id, customer_name AS name, reg_date AS day FROM customers
UNION ALL
SELECT 'riders' AS source, rider_id AS id, rider_name AS name, sign_up AS day FROM riders
"""


# ---------------------------------------------------------------- models

def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return M.customer_kmeans_segments(load_tables(spark, folder).orders)


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return M.delivery_time_model(t.orders, t.deliveries, t.restaurants)


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.customer_churn_model(load_tables(spark, folder).orders)
