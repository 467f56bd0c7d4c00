"""Streaming jobs fed in several batches, stopped and restarted, end equal to the batch reports."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketplace import data_root, rows_of
from dabbaflow import jobs
from dabbaflow.plans.quality import CURATED_ORDER_COLUMNS, DELIVERY_COLUMNS, curate_orders
from dabbaflow.sources import load_tables
from dabbaflow.streaming import feeds, pipelines


def land(folder: str, table: str, pieces: int, dest: str, first: int, last: int) -> None:
    """Copy file-order slices first..last-1 of a table into a landing folder, one file per slice."""
    data = pq.read_table(f"{folder}/{table}.parquet")
    step = -(-data.num_rows // pieces)
    os.makedirs(dest, exist_ok=True)
    for i in range(first, last):
        pq.write_table(data.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/odd"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_slot_counts_survive_restart(spark, folder, work):
    land(folder, "food_orders", 5, f"{work}/in", 0, 3)
    run = lambda: feeds.to_snapshot(pipelines.order_slot_counts(
        feeds.landing_stream(spark, f"{work}/in", "food_orders", 1)), f"{work}/out", f"{work}/ck").awaitTermination()
    run()
    land(folder, "food_orders", 5, f"{work}/in", 3, 5)
    run()
    assert rows_of(spark.read.parquet(f"{work}/out")) == rows_of(jobs.order_time_slots(spark, folder))


def test_monthly_sales_match_batch(spark, folder, work):
    land(folder, "food_orders", 4, f"{work}/in", 0, 4)
    feeds.to_snapshot(pipelines.monthly_sales(feeds.landing_stream(spark, f"{work}/in", "food_orders", 1)),
                      f"{work}/out", f"{work}/ck").awaitTermination()
    expected = jobs.monthly_sales_trend(spark, folder).drop("prev_month_sales")
    assert rows_of(spark.read.parquet(f"{work}/out").select(*expected.columns)) == rows_of(expected)


def test_city_daily_upserts_keep_latest(spark, folder, work):
    t = load_tables(spark, folder)
    run = lambda: feeds.to_upserts(pipelines.city_daily_revenue(
        feeds.landing_stream(spark, f"{work}/in", "food_orders", 1), t.restaurants), f"{work}/out", f"{work}/ck").awaitTermination()
    land(folder, "food_orders", 4, f"{work}/in", 0, 2)
    run()
    land(folder, "food_orders", 4, f"{work}/in", 2, 4)
    run()
    got = feeds.read_upserts(spark, f"{work}/out", ["city", "order_date"])
    expected = (t.orders.join(t.restaurants, "restaurant_id").groupBy("city", "order_date")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    assert rows_of(got) == rows_of(expected)


def test_rider_earnings_match_batch(spark, folder, work):
    t = load_tables(spark, folder)
    land(folder, "deliveries", 4, f"{work}/in", 0, 4)
    feeds.to_upserts(pipelines.rider_earnings(feeds.landing_stream(spark, f"{work}/in", "deliveries", 1), t.orders, t.riders),
                     f"{work}/out", f"{work}/ck").awaitTermination()
    got = feeds.read_upserts(spark, f"{work}/out", ["rider_id", "rider_name", "month_name"])
    assert rows_of(got) == rows_of(jobs.rider_monthly_earnings(spark, folder))


def test_dedup_appends_each_delivery_once(spark, folder, work):
    run = lambda: feeds.to_files(pipelines.first_deliveries(feeds.landing_stream(spark, f"{work}/in", "deliveries", 1)),
                                 f"{work}/out", f"{work}/ck").awaitTermination()
    land(folder, "deliveries", 6, f"{work}/in", 0, 3)
    run()
    run()
    land(folder, "deliveries", 6, f"{work}/in", 3, 6)
    run()
    got = spark.read.parquet(f"{work}/out").select(*DELIVERY_COLUMNS)
    assert got.count() == got.select("delivery_id").distinct().count()
    assert rows_of(got) == rows_of(jobs.curate_deliveries(spark, folder).select(*DELIVERY_COLUMNS))


def test_curated_orders_restart_without_loss_or_repeat(spark, folder, work):
    run = lambda: feeds.to_files(pipelines.curated_orders(feeds.landing_stream(spark, f"{work}/in", "food_orders", 1)),
                                 f"{work}/out", f"{work}/ck", partition_by=["order_month"]).awaitTermination()
    for i in range(4):
        land(folder, "food_orders", 4, f"{work}/in", i, i + 1)
        run()
    got = spark.read.parquet(f"{work}/out").select(*CURATED_ORDER_COLUMNS)
    expected = curate_orders(load_tables(spark, folder).orders)
    assert got.count() == expected.count()
    assert rows_of(got) == rows_of(expected)


def test_watermark_drops_only_rows_later_than_allowed(spark, work):
    rows = [(1, 1, 1, "x", "2023-01-10", "10:00:00", "1.00"), (2, 1, 1, "x", "2023-01-20", "10:00:00", "1.00"),
            (3, 1, 1, "x", "2023-01-18", "10:00:00", "1.00"), (4, 1, 1, "x", "2023-01-02", "10:00:00", "1.00"),
            (5, 1, 1, "x", "2023-01-30", "10:00:00", "1.00")]
    from marketplace import order
    from dabbaflow import schemas
    os.makedirs(f"{work}/in")
    for i, r in enumerate(rows):  # made-up orders, one file per arrival
        df = spark.createDataFrame([order(r[0], day=r[4])], schemas.FOOD_ORDERS).toPandas()
        pq.write_table(__import__("pyarrow").Table.from_pandas(df, preserve_index=False), f"{work}/in/part-{i:03d}.parquet")
    feeds.to_upserts(pipelines.daily_orders_with_watermark(feeds.landing_stream(spark, f"{work}/in", "food_orders", 1)),
                   f"{work}/out", f"{work}/ck").awaitTermination()
    got = {str(r["order_date"]): r["orders"] for r in feeds.read_upserts(spark, f"{work}/out", ["order_date"]).collect()}
    # 01-02 arrives after 01-20 was seen, beyond the 3-day allowance, and is dropped;
    # 01-18 is within it; days still open are counted as far as they have come.
    assert got == {"2023-01-10": 1, "2023-01-18": 1, "2023-01-20": 1, "2023-01-30": 1}
