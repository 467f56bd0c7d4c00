"""Forecasts and recommendations, judged by orders that they have not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketplace import data_root, make_tables, order, rows_of
from dabbaflow.plans import outlook
from dabbaflow.sources import load_tables


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_week(spark, size):
    t, start = load_tables(spark, f"{data_root()}/{size}"), dt.date(2024, 5, 6)
    got = {(r["city"], r["day"]): r["forecast"] for r in outlook.city_demand_forecast(t.orders, t.restaurants).collect()}
    counts = {(r["city"], r["order_date"]): r["count"] for r in t.orders.join(t.restaurants, "restaurant_id").groupBy("city", "order_date").count().collect()}
    cities = {city for city, day in counts if day < start}
    assert set(got) == {(city, start + dt.timedelta(days=n)) for city in cities for n in range(28)}
    error = last_week = 0
    for (city, day), forecast in got.items():
        actual = counts.get((city, day), 0)
        error += abs(actual - forecast)
        last_week += abs(actual - counts.get((city, start - dt.timedelta(days=7 - (day - start).days % 7)), 0))
    actual = sum(counts.get(key, 0) for key in got)
    assert error <= last_week and actual / 2 <= sum(got.values()) <= actual * 2 and min(got.values()) >= 0


def test_forecast_ignores_later_orders(spark):
    t = load_tables(spark, f"{data_root()}/sf0.001")
    earlier = t.orders.where(F.col("order_date") < "2024-05-06")
    assert rows_of(outlook.city_demand_forecast(earlier, t.restaurants)) == rows_of(outlook.city_demand_forecast(t.orders, t.restaurants))


def test_recommends_untried_restaurants_of_the_customers_cities(spark):
    # invented: restaurants 1 to 4 in Pune, 5 in Goa, 6 without a city, 7 in Pune without orders
    rest = [(n, f"Kitchen {n}", city, None) for n, city in enumerate(["Pune", "Pune", "Pune", "Pune", "Goa", None, "Pune"], 1)]
    bought = [(1, 1), (1, 2), (2, 1), (2, 3), (2, 3), (3, 3), (3, 4), (4, 5), (5, 6), (None, 2), (6, 99)]
    orders = [order(n, c, r) for n, (c, r) in enumerate(bought)] + [order(50, 1, 3, day="2024-11-01")]
    t = make_tables(spark, restaurants=rest, orders=orders)
    found = {}
    for r in outlook.restaurant_recommendations(t.orders, t.restaurants, n=2).orderBy("customer_id", "rank").collect():
        found.setdefault(r["customer_id"], []).append(r["restaurant_id"])
    assert found == {1: [3, 4], 2: found[2], 3: [1, 2]} and sorted(found[2]) == [2, 4]
