"""Hand-worked cases for reorder gaps and dish mix (all rows here are invented)."""

import datetime as dt
from decimal import Decimal

from marketplace import make_tables, order
from dabbaflow.plans import customers as C


def test_reorder_gap_counts_days_not_orders(spark):
    orders = [
        # customer 1: three orders on one day count as one order day
        order(1, 1, day="2023-01-01"), order(2, 1, day="2023-01-01"), order(3, 1, day="2023-01-01"),
        order(4, 1, day="2023-01-03"), order(5, 1, day="2023-01-10"), order(6, 1, day="2023-01-11"),
        # customer 2: a single order day has no gap
        order(7, 2, day="2023-02-01"), order(8, 2, day="2023-02-01"),
        # customer 4: an even number of gaps takes the mean of the middle two
        order(9, 4, day="2023-03-01"), order(10, 4, day="2023-03-02"), order(11, 4, day="2023-03-04"),
        order(12, 4, day="2023-03-08"), order(13, 4, day="2023-03-09"),
        # an order without a customer is left out; late arrival does not matter
        order(14, None, day="2023-01-05"), order(15, 1, day="2023-01-02"),
    ]
    t = make_tables(spark, orders=orders)
    got = {r["customer_id"]: r.asDict() for r in C.customer_reorder_gap(t.orders).collect()}
    assert set(got) == {1, 2, 4}
    one = got[1]
    assert (one["order_days"], one["first_order"], one["last_order"]) == (5, dt.date(2023, 1, 1), dt.date(2023, 1, 11))
    # days 1, 2, 3, 10, 11: gaps 1, 1, 7, 1
    assert (one["mean_gap_days"], one["median_gap_days"], one["longest_gap_days"]) == (Decimal("2.50"), 1.0, 7)
    assert (got[2]["order_days"], got[2]["mean_gap_days"], got[2]["median_gap_days"], got[2]["longest_gap_days"]) == (1, None, None, None)
    # days 1, 2, 4, 8, 9: gaps 1, 2, 4, 1
    assert (got[4]["mean_gap_days"], got[4]["median_gap_days"], got[4]["longest_gap_days"]) == (Decimal("2.00"), 1.5, 4)


def test_shift_overlap_equals_brute_force_on_random_spans(spark):
    import random
    from marketplace import delivery
    from dabbaflow.plans import riders as V

    rng = random.Random(11)
    orders, deliveries, spans = [], [], {}
    starts = ["11:59:00", "12:00:00", "12:00:00", "12:10:00", "12:30:00", "23:50:00", "7:5", None]
    ends = ["12:00:00", "12:05:00", "12:20:00", "12:30:00", "12:45:00", "00:10:00", "N/A"]
    for oid in range(1, 121):
        day = rng.choice(["2023-05-01", "2023-05-02"])
        start, end = rng.choice(starts), rng.choice(ends)
        rider = rng.choice([1, 2, 3, None])
        status = rng.choice(["Delivered", "Delivered", "delivered", "Failed"])
        orders.append(order(oid, day=day, time=start))
        copies = rng.choice([1, 1, 2])  # some delivery rows repeat exactly
        for c in range(copies):
            deliveries.append(delivery(oid * 10 + c, oid, rider, status, end))

    def secs(t):
        if t is None or t in ("7:5", "N/A"):
            return None
        h, m, s = (int(x) for x in t.split(":"))
        return h * 3600 + m * 60 + s

    for (oid, _c, _r, _i, day, start, _a) in orders:
        for (_d, o2, rider, status, end) in deliveries:
            if o2 != oid or rider is None or status.lower() != "delivered":
                continue
            s, e = secs(start), secs(end)
            if s is None or e is None:
                continue
            begin = day.toordinal() * 86400 + s  # an order may still be open on the next day
            spans.setdefault(rider, set()).add((oid, begin, begin + (e - s) % 86400, day))
    expected = {}
    for rider, rows in spans.items():
        hit = {(a, day) for (a, sa, ea, day) in rows for (b, sb, eb, _) in rows if a != b and sb < ea and sa < eb}
        for day in {d for _, d in hit}:
            expected[rider, day] = (len({r[0] for r in rows if r[3] == day}), sum(d == day for _, d in hit))
    t = make_tables(spark, orders=orders, deliveries=deliveries)
    got = {(r["rider_id"], r["order_date"]): (r["orders"], r["overlapping_orders"])
           for r in V.rider_shift_overlap(t.orders, t.deliveries).collect()}
    assert expected and got == expected
