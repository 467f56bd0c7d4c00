"""Source-format CSV round trips and curated tables."""

import glob
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marketplace import data_root, make_tables, order, rows_of
from dabbaflow import jobs, schemas
from dabbaflow.plans import quality as Q
from dabbaflow.sources import read_source_csv, read_table, write_source_csv


def test_restaurant_csv_keeps_every_byte(spark):
    folder = f"{data_root()}/odd"
    src = read_table(spark, folder, "restaurants")
    # Made-up awkward row: empty name, NULL city, quotes, comma and curly apostrophes.
    odd = spark.createDataFrame([(10 ** 12, "", None, ' "Chef’s", special  ')], schemas.RESTAURANTS)
    breaks = spark.createDataFrame([(10 ** 12 + 1, "two\r\nlines", "\r\n", "ends with\r"), (10 ** 12 + 2, "a\nb", "\r", "\"\r\n\"")], schemas.RESTAURANTS)
    src = src.unionByName(odd).unionByName(breaks)
    out = tempfile.mkdtemp(prefix="csv-")
    write_source_csv(src, schemas.RESTAURANTS, out)
    back = read_source_csv(spark, out, schemas.RESTAURANTS)
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0
    files = [open(p, "rb").read() for p in sorted(glob.glob(f"{out}/part-*"))]
    assert all(f.startswith(b'"restaurant_id","restaurant_name","city","opening_hours"\r\n') and f.endswith(b"\r\n") for f in files if f)
    raw = b"".join(files)
    assert b'1000000000000,"",,"' in raw and not raw.startswith(b"\xef\xbb\xbf")


def test_dimension_roundtrip_job(spark):
    folder = f"{data_root()}/odd"
    got = jobs.dimension_csv_roundtrip(spark, folder)
    c = read_table(spark, folder, "customers").select(F.lit("customers"), "customer_id", "customer_name", "reg_date")
    r = read_table(spark, folder, "riders").select(F.lit("riders"), "rider_id", "rider_name", "sign_up")
    assert rows_of(got) == rows_of(c.union(r))


def test_curated_orders_flag_times(spark):
    t = make_tables(spark, orders=[order(1, time="12:00:00"), order(2, time=None), order(3, time="24:00:00"),
                                   order(4, time=" 9:05:00 ")])
    got = {r["order_id"]: (r["order_seconds"], r["time_flag"], r["order_time"]) for r in Q.curate_orders(t.orders).collect()}
    assert got == {1: (43200, "ok", "12:00:00"), 2: (None, "missing", None), 3: (None, "malformed", "24:00:00"),
                   4: (32700, "ok", " 9:05:00 ")}


def test_curate_jobs_write_tables_and_counts(spark):
    folder = f"{data_root()}/odd"
    orders = jobs.curate_food_orders(spark, folder)
    assert orders.count() == read_table(spark, folder, "food_orders").count()
    deliveries = jobs.curate_deliveries(spark, folder)
    raw = read_table(spark, folder, "deliveries")
    assert deliveries.count() == raw.distinct().count()
    assert deliveries.where(F.col("is_delivered").isNull()).count() == 0


def test_decimal_amounts_survive_curation(spark):
    t = make_tables(spark, orders=[order(1, amount="135000.99")])
    assert Q.curate_orders(t.orders).collect()[0]["total_amount"] == Decimal("135000.99")
