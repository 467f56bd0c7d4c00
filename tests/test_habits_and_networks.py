"""Communities, similar names, dish sequences, meals and stored months against brute force on small tables."""

import datetime as dt
import glob
import itertools
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from marketplace import data_root, make_tables, order, rows_of
from dabbaflow.plans import demand, habits, networks
from dabbaflow.sources import load_tables


def modularity(links, group):
    """Bipartite modularity and, for each member, the gain of its best move alone."""
    m, degree = len(links), Counter(x for link in links for x in link)
    inside = sum(group[a] == group[b] for a, b in links)
    sizes = defaultdict(Counter)
    for member, n in degree.items():
        sizes[member[0]][group[member]] += n
    expected = sum(n * sizes["restaurant"][g] for g, n in sizes["customer"].items())
    ties = defaultdict(Counter)
    for a, b in links:
        ties[a][group[b]] += 1
        ties[b][group[a]] += 1
    gains = {}
    for member, own in ties.items():
        across = sizes["restaurant" if member[0] == "customer" else "customer"]
        worth = lambda g: own[g] / m - degree[member] * across[g] / m**2
        gains[member] = max(0, *map(worth, own)) - worth(group[member])
    return inside / m - expected / m**2, gains


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_communities_beat_cities_and_leave_nobody_better_elsewhere(spark, size):
    t = load_tables(spark, f"{data_root()}/{size}")
    city = {("restaurant", r["restaurant_id"]): r["city"] for r in t.restaurants.collect()}
    links = {(("customer", r["customer_id"]), ("restaurant", r["restaurant_id"])) for r in t.orders.where("customer_id IS NOT NULL").collect()}
    links = [link for link in links if link[1] in city]
    found = {(r["member"], r["id"]): r["community"] for r in networks.restaurant_communities(t.orders, t.restaurants).collect()}
    assert set(found) == {x for link in links for x in link}
    by_city, degree = dict(city), Counter(x for link in links for x in link)
    outlets, ties = Counter(), defaultdict(Counter)
    for a, b in links:
        outlets[city[b]] += 1
        ties[a][city[b]] += 1
    for member, own in ties.items():
        by_city[member] = max(own, key=lambda g: own[g] - degree[member] * outlets[g] / len(links))
    score, gains = modularity(links, found)
    assert score >= modularity(links, by_city)[0] - 1e-12
    assert sum(gain > 1e-12 for gain in gains.values()) <= len(gains) / 100


def one_error(a, b):
    if len(a) == len(b):
        differ = [n for n in range(len(a)) if a[n] != b[n]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_similar_names_equal_brute_force(spark):
    # made-up names, with every kind of error, accents, repeated letters and near misses
    names = ["Asha Rao", " asha  RAO ", "Ahsa Rao", "Asha Roa", "Asha Raoo", "Asha Ro", "Aaha Rao", "Ash Roa", "José", "Jose", "Jsoé", "ab", "ba", "a", "b", "", "  ", None, "abc", "cab", "bca", "aab", "aba", "अमित", "अमति", "xab", "abx", "cxyd", "cyzd"]
    rows = list(enumerate(names + ["Jose"]))
    t = make_tables(spark, customers=[(n, name, None) for n, name in rows])
    held = Counter(" ".join(name.split()).lower() for _, name in rows if name and name.strip())
    want = sorted((a, b, held[a], held[b]) for a, b in itertools.product(held, held) if a < b and one_error(a, b))
    assert sorted(map(tuple, networks.similar_customer_accounts(t.customers).collect())) == want and len(want) > 15


def test_dish_sequences_equal_brute_force(spark):
    # made-up histories of 40 customers, several dishes on one day and repeated orders among them
    dishes = ["Dosa", "Idli", "Vada", "Tea"]
    bought = [(c, (c * k * k + k) % 9, dishes[(c * k + k // 2) % 4]) for c in range(40) for k in range(8)]
    orders = [order(n, c, item=d, day=str(dt.date(2023, 1, 1) + dt.timedelta(days=day))) for n, (c, day, d) in enumerate(bought + bought[:9])]
    orders += [order(1000, None), order(1001, 99, item=None), order(1002, 98, item="Rare")]
    history = defaultdict(lambda: defaultdict(set))
    for c, day, d in [*bought, (98, 0, "Rare")]:
        history[c][day].add(d)

    def follows(c, sequence):
        left = list(sequence)
        for day in sorted(history[c]):
            if left and left[0] in history[c][day]:
                left.pop(0)
        return not left

    counts = {s: sum(follows(c, s) for c in history) for n in range(1, 7) for s in itertools.product(dishes, repeat=n)}
    least = max(0.3 * len(history), 10)
    want = {s: (n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= least}
    t = make_tables(spark, orders=orders)
    got = {tuple(r["dishes"]): (r["customers"], r["chance"]) for r in habits.next_dish_sequences(t.orders, "0.3").collect()}
    assert got == want and max(map(len, got)) > 2
    assert habits.next_dish_sequences(t.orders.limit(0)).count() == 0


def test_partitions_hand_on_counts_of_followers_not_histories():
    # made-up purchases of 1,000 customers: dish 0, then 1, for every other one on the same day; every fifth has dish 0 again later, all have an unlisted dish 7
    day = lambda dish, n: dish * habits.DAYS + n
    histories = [[day(0, 5), day(1, 5 + c % 2), day(7, 9), *([day(0, 8)] if c % 5 == 0 else [])] for c in range(1000)]
    batches = [pa.record_batch([pa.array(histories[n : n + 600], pa.list_(pa.int64()))], ["purchases"]) for n in (0, 600)]
    counted = [row for batch in habits._count_followers([(0, 0, 1), (0, 1, 0), (1, 0, 0)])(iter(batches)) for row in batch.to_pylist()]
    assert counted == [{"sequence": 0, "customers": 0}, {"sequence": 1, "customers": 100}, {"sequence": 2, "customers": 0}]


def test_meals_join_orders_less_than_two_hours_apart(spark):
    times = [("2023-05-01", "21:30:00"), ("2023-05-01", "23:29:59"), ("2023-05-02", "01:00:00"), ("2023-05-02", "03:00:00"), ("2023-05-02", "04:59:59"), ("2023-05-02", "bad")]
    t = make_tables(spark, orders=[order(n, day=day, time=clock) for n, (day, clock) in enumerate(times)])
    got = habits.customer_order_sessions(t.orders).orderBy("start_date", "start_time").collect()
    assert [(str(r["start_date"]), r["start_time"], float(r["minutes"]), r["orders"], r["dishes"]) for r in got] == [("2023-05-01", "21:30:00", 210.0, 3, 1), ("2023-05-02", "03:00:00", 119.98, 2, 1)]


def test_waits_without_an_end_count_as_at_risk(spark):
    # customers 1 and 2 come back after 3 and 10 days, 3 waits for 5 days when the table ends, 4 orders on the last day only
    days = [(1, 1), (1, 4), (1, 9), (2, 1), (2, 1), (2, 11), (3, 6), (4, 11), (None, 11)]
    t = make_tables(spark, orders=[order(n, c, day=f"2023-05-{d:02}") for n, (c, d) in enumerate(days)])
    assert rows_of(habits.reorder_survival(t.orders)) == [(10, 1, 1, 1.0), (3, 3, 1, round(1 / 3, 6))]


def test_refresh_rewrites_only_months_with_new_orders(spark, tmp_path):
    path = str(tmp_path / "months")
    orders = make_tables(spark, orders=[order(1, day="2023-01-05"), order(2, day="2023-02-05"), order(3, day="2023-03-05", amount=None), order(4, day="2023-02-07", customer_id=2), order(5, day="2023-04-01")]).orders
    demand.load_monthly_sales(orders.where("order_id < 4"), path)
    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{path}/month=*/*.parquet")}
    before = files()
    for _ in range(2):
        demand.refresh_monthly_sales(orders, orders.where("order_id >= 4"), path)
        got = {r["month"]: (r["total_orders"], r["customers"], r["refreshed"]) for r in spark.read.schema(demand.MONTHLY_SALES_COLUMNS).parquet(path).collect()}
        assert got == {"2023-01": (1, 1, False), "2023-02": (2, 2, True), "2023-03": (1, 1, False), "2023-04": (1, 1, True)}
    kept = {f for f in before if "month=2023-02" not in f}
    assert len(kept) == 2 and all(files()[f] == before[f] for f in kept)
