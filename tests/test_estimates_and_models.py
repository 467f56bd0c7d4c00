"""Approximate reports against brute force, and models on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketplace import data_root
from dabbaflow import jobs
from dabbaflow.plans.common import order_delivery_pairs
from dabbaflow.sources import load_tables


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


def test_heavy_dishes_are_complete_and_exact(spark, folder):
    orders = load_tables(spark, folder).orders
    n = orders.count()
    exact = {r[0]: r[1] for r in orders.where(F.col("order_item").isNotNull()).groupBy("order_item").count().collect()}
    got = dict(jobs.approx_heavy_dishes(spark, folder).collect())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_distinct_customer_estimates_within_five_percent(spark, folder):
    t = load_tables(spark, folder)
    exact = {(r[0], r[1]): r[2] for r in t.orders.join(t.restaurants, "restaurant_id")
             .groupBy("city", F.date_format("order_date", "yyyy-MM")).agg(F.count_distinct("customer_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_by_city_month(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_minute_quantiles_rank_within_one_percent(spark, folder):
    t = load_tables(spark, folder)
    pairs = order_delivery_pairs(t.orders, t.deliveries, delivered_only=True)
    values = {}
    for r in pairs.where(F.col("rider_id").isNotNull() & F.col("elapsed").isNotNull()).select("rider_id", "elapsed").collect():
        values.setdefault(r[0], []).append(r[1] / 60.0)
    got = jobs.approx_delivery_minute_quantiles(spark, folder).collect()
    assert {r["rider_id"] for r in got} == set(values)
    for r in got:
        v = np.sort(values[r["rider_id"]])
        assert r["n"] == len(v)
        slack = max(1, 0.01 * len(v))
        for q, est in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            assert lo - slack <= q * len(v) <= hi + slack


def test_kmeans_assigns_each_customer_its_nearest_centre(spark, folder):
    seg = jobs.customer_kmeans_segments(spark, folder)
    rows = seg.collect()
    assert len(rows) == load_tables(spark, folder).orders.where(F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct().count()
    x = np.array([[np.log1p(r["recency_days"]), np.log1p(r["orders"]), np.log1p(r["spend"])] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["cluster"] for r in rows])
    centres = np.array([z[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.97
    spread = ((z - centres[np.searchsorted(sorted(set(labels)), labels)]) ** 2).sum()
    assert spread < ((z - z.mean(axis=0)) ** 2).sum() * 0.6


def test_delivery_model_no_worse_than_the_mean_on_held_out_rows(spark, folder):
    pred = jobs.delivery_time_model(spark, folder)
    stats = pred.agg(F.sqrt(F.avg((F.col("minutes") - F.col("predicted_minutes")) ** 2)).alias("rmse"),
                     F.stddev_pop("minutes").alias("spread"), F.count(F.lit(1)).alias("n")).collect()[0]
    assert stats["n"] > 1000
    assert stats["rmse"] <= stats["spread"] * 1.02
