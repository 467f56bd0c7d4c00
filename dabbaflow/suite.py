"""Run every report over one export folder and write each result to its own folder.

Each run has a numbered folder.  A finished report leaves a `_SUCCESS` marker
there, and so does a finished run.  A stopped run is resumed: it skips reports
whose marker is present and writes the others, also one that was interrupted
half way.  After a finished run the next one starts anew, over the tables as
they are then.

Seven reports read delivery rows beside their orders.  A run joins the two
tables once, writes the matched rows and lets those reports read them.  A few
reports run at a time, so that small ones don't leave the cluster idle.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs
from .plans import restaurants, riders
from .plans.common import MATCHED_COLUMNS, matched_rows
from .session import work_folder
from .sources import load_tables
from .sources.tables import Tables

#: Reports that run at the same time.
AT_ONCE = 4

# The reports the suite runs, each with its default parameters.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "customer_top_dishes": jobs.customer_top_dishes,
    "order_time_slots": jobs.order_time_slots,
    "order_time_slots_rounded": jobs.order_time_slots_rounded,
    "frequent_customer_aov": jobs.frequent_customer_aov,
    "high_value_customers": jobs.high_value_customers,
    "undelivered_orders": jobs.undelivered_orders,
    "restaurant_revenue_rank": jobs.restaurant_revenue_rank,
    "top_dish_by_city": jobs.top_dish_by_city,
    "lapsed_customers": jobs.lapsed_customers,
    "cancellation_rates": jobs.cancellation_rates,
    "delivery_durations": jobs.delivery_durations,
    "rider_average_time": jobs.rider_average_time,
    "restaurant_growth": jobs.restaurant_growth,
    "restaurant_growth_compact": jobs.restaurant_growth_compact,
    "customer_segments": jobs.customer_segments,
    "rider_monthly_earnings": jobs.rider_monthly_earnings,
    "delivery_ratings": jobs.delivery_ratings,
    "restaurant_peak_day": jobs.restaurant_peak_day,
    "customer_lifetime_value": jobs.customer_lifetime_value,
    "monthly_sales_trend": jobs.monthly_sales_trend,
    "rider_efficiency": jobs.rider_efficiency,
    "seasonal_top_dishes": jobs.seasonal_top_dishes,
    "city_revenue_rank": jobs.city_revenue_rank,
}

# Those of them that read matched rows, given tables whose deliveries carry the columns of their orders.
MATCHED_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "delivery_durations": lambda t: riders.delivery_durations(t.orders, t.deliveries),
    "rider_average_time": lambda t: riders.rider_average_time(t.orders, t.deliveries, t.riders),
    "restaurant_growth": lambda t: restaurants.restaurant_growth(t.orders, t.deliveries, t.restaurants),
    "restaurant_growth_compact": lambda t: restaurants.restaurant_growth_compact(t.orders, t.deliveries, t.restaurants),
    "rider_monthly_earnings": lambda t: riders.rider_monthly_earnings(t.orders, t.deliveries, t.riders),
    "delivery_ratings": lambda t: riders.delivery_ratings(t.orders, t.deliveries),
    "rider_efficiency": lambda t: riders.rider_efficiency(t.orders, t.deliveries),
}


def _files(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _done(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the marker of a finished write or run."""
    files, marker = _files(spark, path + "/_SUCCESS")
    return bool(files.exists(marker))


def current_run(spark: SparkSession, out: str) -> str:
    """The folder of the last run if it was stopped, else that of a new one."""
    files, top = _files(spark, out)
    names = [f.getPath().getName() for f in files.listStatus(top)] if files.exists(top) else []
    last = max((int(n[4:]) for n in names if n.startswith("run-")), default=0)
    stopped = last and not _done(spark, f"{out}/run-{last:06}")
    return f"{out}/run-{last if stopped else last + 1:06}"


def with_matched_rows(spark: SparkSession, folder: str, path: str) -> Tables:
    """The folder's tables, with deliveries that carry their orders' columns: written to `path` unless they are there."""
    tables = load_tables(spark, folder)
    matched = matched_rows(tables.orders, tables.deliveries, *MATCHED_COLUMNS)
    if not _done(spark, path):
        matched.write.mode("overwrite").parquet(path)
    return replace(tables, deliveries=spark.read.schema(matched.schema).parquet(path))


def run_suite(spark: SparkSession, folder: str, out: str, reports: dict | None = None) -> list[dict]:
    """Write every report to a folder of its own under the current run; `path` in the log names it.

    A report that fails stops the run after the others have ended.
    """
    run, reports = current_run(spark, out), reports or REPORTS
    kept = {name for name in reports if _done(spark, f"{run}/{name}")}
    matched = {name: MATCHED_REPORTS[name] for name, job in reports.items() if name not in kept and name in MATCHED_REPORTS and job is REPORTS[name]}
    tables = with_matched_rows(spark, folder, f"{run}/matched_rows") if matched else None

    def write(name: str) -> dict:
        if name not in kept:
            result = matched[name](tables) if name in matched else reports[name](spark, folder)
            result.write.mode("overwrite").parquet(f"{run}/{name}")
        return {"report": name, "status": "kept" if name in kept else "written", "path": f"{run}/{name}"}

    with ThreadPoolExecutor(AT_ONCE) as pool:
        log = list(pool.map(write, reports))
    files, marker = _files(spark, run + "/_SUCCESS")
    files.create(marker).close()
    return log


def report_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the suite into the shared folder and list each report with its row count."""
    log = run_suite(spark, folder, work_folder(spark, "report_suite", folder))
    parts = [spark.read.parquet(e["path"]).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(e["report"]).alias("report"), F.lit(e["status"]).alias("status"), "rows")
             for e in log]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def main(argv: list[str] | None = None) -> None:
    """Command line: python -m dabbaflow.suite <table_folder> <output_folder>."""
    import sys
    args = argv if argv is not None else sys.argv[1:]
    from .session import build_session
    spark = build_session()
    print(json.dumps(run_suite(spark, args[0], args[1])))


if __name__ == "__main__":
    main()
