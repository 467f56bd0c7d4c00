"""Jobs run again over changed tables, and rows at the edges of days, groups and keys."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketplace import data_root, delivery, make_tables, order, rows_of
from dabbaflow import jobs, suite
from dabbaflow.operators import rank_in_group
from dabbaflow.plans import demand, quality, riders
from dabbaflow.streaming import jobs as streams
from dabbaflow.streaming import pipelines

STREAMS = {
    "stream_order_slot_counts": jobs.order_time_slots,
    "stream_monthly_sales": lambda spark, folder: jobs.monthly_sales_trend(spark, folder).drop("prev_month_sales"),
    "stream_city_daily_revenue": None,
    "stream_rider_earnings": jobs.rider_monthly_earnings,
    "stream_deliveries_dedup": None,
    "stream_curated_orders_restart": jobs.curate_food_orders,
    "stream_undelivered_orders": jobs.undelivered_orders,
    "stream_daily_orders_watermark": None,
}


def split(source: str, name: str, target: str, parts: range, of: int = 4) -> None:
    """Some of the parts of a table, as files of a folder table."""
    rows = pq.read_table(f"{source}/{name}.parquet")
    step = -(-rows.num_rows // of)
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    for n in parts:
        pq.write_table(rows.slice(n * step, step), f"{target}/{name}.parquet/part-{n:05}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folder_tables_that_grow(spark, name):
    source, target = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="grow-")
    for table in ("customers", "restaurants", "riders"):
        split(source, table, target, range(4))
    job = getattr(streams, name)
    for parts in (range(2), range(2, 4)):
        for table in ("food_orders", "deliveries"):
            split(source, table, target, parts)
        grown = job(spark, target)
    columns = grown.columns
    if name == "stream_daily_orders_watermark":  # late rows of the second run are dropped as they should be
        assert 0 < grown.agg(F.sum("orders")).first()[0] <= jobs.read_table(spark, source, "food_orders").count()
        return
    if name != "stream_rider_earnings":  # its orders are a static table, which was half there in the first run
        assert rows_of(grown) == rows_of(job(spark, source).select(*columns))
    if STREAMS[name] and name != "stream_rider_earnings":
        assert rows_of(grown) == rows_of(STREAMS[name](spark, source).select(*columns))


def test_suite_resumes_a_stopped_run_and_refreshes_after_a_finished_one(spark):
    out, rows, broken = tempfile.mkdtemp(prefix="suite-"), [3], [True]

    def second(session, folder):
        if broken[0]:
            raise OSError("stopped")
        return session.range(rows[0])

    reports = {"first": lambda session, folder: session.range(rows[0]), "second": second}
    with pytest.raises(OSError):
        suite.run_suite(spark, "unused", out, reports)
    broken[0] = False
    assert [e["status"] for e in suite.run_suite(spark, "unused", out, reports)] == ["kept", "written"]
    rows[0] = 5
    log = suite.run_suite(spark, "unused", out, reports)
    assert [e["status"] for e in log] == ["written", "written"]
    assert [spark.read.parquet(e["path"]).count() for e in log] == [5, 5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suite_reports_on_matched_rows_equal_the_single_reports(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reports = {name: suite.REPORTS[name] for name in suite.MATCHED_REPORTS}
    for entry in suite.run_suite(spark, folder, tempfile.mkdtemp(prefix="suite-"), reports):
        assert rows_of(spark.read.parquet(entry["path"])) == rows_of(reports[entry["report"]](spark, folder))


def test_integrity_check_fails_on_a_repeated_key_whatever_is_read(spark):
    day = dt.date(2022, 1, 1)
    tables = make_tables(spark, customers=[(1, "A", day), (1, "B", day)], restaurants=[(1, "R", "Pune", None)], riders=[(1, "V", day)],
                         orders=[order(1)], deliveries=[delivery(1, 1)])
    with pytest.raises(Exception, match="NULL or repeated"):
        quality.reference_integrity_check(tables).count()


def test_overlap_across_midnight_counts_for_both_days(spark):
    t = make_tables(spark, orders=[order(1, day="2023-05-01", time="23:50:00"), order(2, day="2023-05-02", time="00:05:00")],
                    deliveries=[delivery(1, 1, time="00:30:00"), delivery(2, 2, time="00:20:00")])
    got = {(str(r["order_date"]), r["orders"], r["overlapping_orders"]) for r in riders.rider_shift_overlap(t.orders, t.deliveries).collect()}
    assert got == {("2023-05-01", 1, 1), ("2023-05-02", 1, 1)}


def test_watermark_days_are_order_dates_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        orders = make_tables(spark, orders=[order(1, day="2023-01-10")]).orders
        assert [str(r["order_date"]) for r in pipelines.daily_orders_with_watermark(orders).collect()] == ["2023-01-10"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_winning_dish_without_a_name_is_empty_text_not_null(spark):
    got = demand.seasonal_top_dishes(make_tables(spark, orders=[order(1, item=""), order(2, item=None, day="2023-12-01")]).orders)
    assert {r["season"]: r["fvrt_dish_season_wise"] for r in got.collect()} == {"Summer": "", "Winter": None}


def test_rank_in_group_equals_a_plain_window(spark):
    rows = spark.range(400).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("c"), F.col("id") % 3)).alias("city"),
                                   F.when(F.col("id") % 11 > 0, (F.col("id") * F.col("id") % 97 - 3).cast("decimal(22,2)") / 4).alias("revenue"))
    rows.createOrReplaceTempView("ranked_rows")
    plain = spark.sql("SELECT *, rank() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST) AS rank FROM ranked_rows")
    assert rows_of(rank_in_group(rows, "city", "revenue", "rank")) == rows_of(plain)
