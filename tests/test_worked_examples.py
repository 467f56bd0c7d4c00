"""Hand-worked cases for the reports' rules (all rows here are invented)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketplace import delivery, make_tables, order
from dabbaflow.functions import clock_seconds, clock_text, elapsed_seconds, percent, round_div
from dabbaflow.plans import customers as C
from dabbaflow.plans import demand as D
from dabbaflow.plans import quality as Q
from dabbaflow.plans import riders as V

REST = [(1, "Spice Hub", "Pune", None), (2, "Spice Hub", "Pune", None), (3, "Tandoor", "Goa", None)]
RIDERS = [(1, "Ravi", None), (2, "Asha", None)]


def test_clock_text_accepts_only_real_times(spark):
    texts = ["12:30:00", "  13:45:10 ", "9:05:00", "", "N/A", "24:00:00", "25:13:00", "7:5", "12.30.00", "00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(clock_text(F.col("t")), clock_seconds(F.col("t"))).collect()]
    assert got == [("12:30:00", 45000), ("13:45:10", 49510), ("09:05:00", 32700)] + [(None, None)] * 8


def test_elapsed_crosses_midnight(spark):
    df = spark.createDataFrame([("23:50:00", "00:10:00"), ("10:00:00", "10:00:00"), ("10:00:00", None)], "o string, d string")
    got = [r[0] for r in df.select(elapsed_seconds(clock_seconds(F.col("o")), clock_seconds(F.col("d")))).collect()]
    assert got == [1200, 0, None]


def test_exact_rounding_of_ties(spark):
    df = spark.createDataFrame([(23, 160), (-1, 8), (1, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("14.38"), Decimal("-12.50"), None, Decimal("66.67")]
    money = spark.createDataFrame([(Decimal("0.50"), 1), (Decimal("2.49"), 2)], "s decimal(12,2), c long")
    assert [r[0] for r in money.select(round_div(F.col("s"), F.col("c"), 0, 22, 2)).collect()] == [Decimal(1), Decimal(1)]


def test_top_dishes_keeps_ties_and_date_cut(spark):
    counts = {"a": 6, "b": 6, "c": 5, "d": 4, "e": 3, "f": 2, "g": 1}
    rows, oid = [], 0
    for item, n in counts.items():
        for _ in range(n):
            oid += 1
            rows.append(order(oid, customer_id=1, item=item, day="2024-06-01"))
    rows.append(order(900, customer_id=1, item="old", day="2021-05-31"))  # a day before the cut
    rows.append(order(901, customer_id=2, item="g", day="2024-06-01"))  # another customer
    t = make_tables(spark, customers=[(1, "ARJUN MÉHTA", None), (2, "Arjun  Mehta", None)], orders=rows)
    got = dict(C.customer_top_dishes(t.customers, t.orders, "Arjun Mehta", as_of="2024-06-01").collect())
    assert got == {"a": 6, "b": 6, "c": 5, "d": 4, "e": 3, "f": 2}


def test_order_time_slots_round_and_floor(spark):
    times = ["00:10:00", "01:00:00", "02:00:00", "23:00:00", None]
    t = make_tables(spark, orders=[order(i, time=x) for i, x in enumerate(times)])
    assert dict(D.order_time_slots(t.orders).collect()) == {
        "00:00 - 02:00": 2, "02:00 - 04:00": 1, "22:00 - 00:00": 1, None: 1}
    rounded = {(r[0], r[1]): r[2] for r in D.order_time_slots_rounded(t.orders).collect()}
    assert rounded == {(0, 2): 1, (2, 4): 2, (24, 26): 1, (None, None): 1}
    floor = {(r[0], r[1]): r[2] for r in D.order_time_slots_rounded(t.orders, mode="floor").collect()}
    assert floor == {(0, 2): 2, (2, 4): 1, (22, 24): 1, (None, None): 1}


def test_aov_counts_unknown_amounts_as_orders(spark):
    t = make_tables(spark, customers=[(1, "Meera", None)],
                    orders=[order(1, amount="10"), order(2, amount="11"), order(3, amount=None)])
    assert [tuple(r) for r in C.frequent_customer_aov(t.customers, t.orders, more_than=2).collect()] == [("Meera", Decimal(11))]
    assert C.frequent_customer_aov(t.customers, t.orders, more_than=3).count() == 0


def test_high_value_merges_namesakes_by_name_only(spark):
    t = make_tables(spark, customers=[(1, "Kiran", None), (2, "Kiran", None), (3, "Zoya", None)],
                    orders=[order(1, 1, amount="60000"), order(2, 2, amount="60000"), order(3, 3, amount="100000")])
    assert [tuple(r) for r in C.high_value_customers(t.customers, t.orders).collect()] == [("Kiran", Decimal("120000.00"))]
    assert C.high_value_customers(t.customers, t.orders, by_id=True).count() == 0


def test_lapsed_customers_follow_not_in_rules(spark):
    def run(first, second):
        rows = [order(i, customer_id=c, day="2023-03-01") for i, c in enumerate(first)]
        rows += [order(100 + i, customer_id=c, day="2024-03-01") for i, c in enumerate(second)]
        t = make_tables(spark, orders=rows)
        return sorted((r[0] for r in C.lapsed_customers(t.orders).collect()), key=lambda x: (x is None, x))
    assert run([1, 2, None], [2]) == [1]
    assert run([1, 2, None], [2, None]) == []
    assert run([1, 2, None], []) == [1, 2, None]


def test_rider_means_round_in_different_places(spark):
    t = make_tables(spark, riders=RIDERS,
                    orders=[order(i, time="12:00:00") for i in range(4)],
                    deliveries=[delivery(i, i, time=x) for i, x in enumerate(["12:10:00", "12:10:00", "12:10:00", "12:10:01"])])
    assert V.rider_average_time(t.orders, t.deliveries, t.riders).collect()[0]["riders_avg_time_taken"] == Decimal("10.00")
    assert V.rider_efficiency(t.orders, t.deliveries).collect()[0]["avg_taken_time"] == Decimal("10.01")


def test_segments_compare_spend_with_mean_order(spark):
    t = make_tables(spark, orders=[order(1, 1, amount="10"), order(2, 2, amount="20"), order(3, 3, amount="30")])
    got = {r[0]: (r[1], r[2]) for r in C.customer_segments(t.orders).collect()}
    assert got == {"Gold": (1, Decimal("30.00")), "Silver": (2, Decimal("30.00"))}


def test_earnings_round_each_order(spark):
    t = make_tables(spark, riders=RIDERS, orders=[order(1, amount="10.06"), order(2, amount="10.06")],
                    deliveries=[delivery(1, 1), delivery(2, 2, status="Not Delivered")])
    got = V.rider_monthly_earnings(t.orders, t.deliveries, t.riders).collect()
    assert [(r["month_name"], r["ind_rider_earnings"]) for r in got] == [("05-23", Decimal("1.60"))]


def test_ratings_bands(spark):
    secs = [899, 900, 1200, 1201, None]
    times = [None if s is None else f"{12 + s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}" for s in secs]
    t = make_tables(spark, orders=[order(i, time="12:00:00") for i in range(5)],
                    deliveries=[delivery(i, i, time=x) for i, x in enumerate(times)])
    assert dict(V.delivery_ratings(t.orders, t.deliveries).collect()) == {"5-star": 1, "4-star": 2, "3-star": 2}


def test_seasons_and_tied_dishes(spark):
    months = [1, 2, 5, 6, 9, 10]
    rows = [order(i, item="b" if i % 2 else "a", day=f"2023-{m:02d}-01") for i, m in enumerate(months)]
    t = make_tables(spark, orders=rows)
    got = dict(D.seasonal_top_dishes(t.orders).collect())
    assert got == {"Winter": "a,b", "Summer": "a,b", "Rainy": "a,b"}


def test_late_orders_use_all_earlier_ids(spark):
    days = ["2023-01-10", "2023-01-20", "2023-01-05", "2023-01-19", "2023-01-21"]
    t = make_tables(spark, orders=[order(i, day=d) for i, d in enumerate(days)])
    got = {r["order_id"]: r["days_late"] for r in D.late_arriving_orders(t.orders, rows_per_block=2).collect()}
    assert got == {2: 15}


def test_integrity_check_fails_on_repeated_parent_key(spark):
    t = make_tables(spark, customers=[(1, "A", None), (1, "B", None)], restaurants=REST, riders=RIDERS,
                    orders=[order(1)])
    try:
        Q.reference_integrity_check(t).collect()
    except Exception as err:
        assert "NULL or repeated" in str(err)
    else:
        raise AssertionError("repeated customer_id was not reported")
