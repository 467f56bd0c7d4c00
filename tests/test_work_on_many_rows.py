"""Reports do not make far more rows than they read."""

from marketplace import make_tables, order
from dabbaflow.plans import demand, networks, outlook


def steps(node):
    """Every step of a plan that ran, those of its stages too."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from steps(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from steps(node.plan())
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from steps(children.apply(i))


def most_rows(report):
    """Runs a report and returns the most rows that one of its steps made."""
    report.collect()
    counts = [s.metrics().get("numOutputRows") for s in steps(report._jdf.queryExecution().executedPlan())]
    return max(c.get().value() for c in counts if c.isDefined())


def test_subtotals_are_not_made_from_a_copy_of_all_customers_for_each_level(spark):
    t = make_tables(spark, restaurants=[(1, "Spice Hub", "Pune", None)], orders=[order(n, customer_id=n) for n in range(200)])
    cube = demand.sales_cube(t.orders, t.restaurants)
    assert most_rows(cube) == 200
    assert [r.customers for r in cube.collect()] == [200] * 8


def keys_in_memory(report):
    """Runs a report and returns the keys of each table that its aggregations keep in memory."""
    report.collect()
    ran = steps(report._jdf.queryExecution().executedPlan())
    return [s.simpleString(1000).split("keys=[")[1].split("]")[0] for s in ran if s.getClass().getSimpleName() == "HashAggregateExec"]


def test_customers_and_restaurants_of_a_day_are_not_kept_in_one_table(spark):
    days = demand.daily_order_summary(make_tables(spark, orders=[order(1), order(2, customer_id=None), order(3, restaurant_id=2)]).orders)
    assert not any("customer_id" in keys and "restaurant_id" in keys for keys in keys_in_memory(days))
    assert [(r.orders, r.customers, r.restaurants) for r in days.collect()] == [(3, 1, 2)]


def test_communities_are_found_from_pairs_of_ids(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "customer_id long, restaurant_id long")
    outlets = spark.createDataFrame([(10, 1, 5), (11, 1, 5), (12, 1, 6)], "restaurant_id long, restaurant_id_links long, community long")
    customers = spark.createDataFrame([(1, 2, None), (2, 1, None)], "customer_id long, customer_id_links long, community long")
    best = networks._best_communities(pairs, "customer_id", "restaurant_id", outlets, 3, customers)
    assert sorted(map(tuple, best.collect())) == [(1, 2, 5), (2, 1, 6)]


def test_restaurants_that_a_customer_knows_are_not_looked_up(spark):
    known = [(customer, restaurant) for customer in range(40) for restaurant in range(30)] + [(40, restaurant) for restaurant in range(30, 60)]
    t = make_tables(spark, restaurants=[(n, f"Outlet {n}", "Pune", None) for n in range(60)], orders=[order(n, *pair) for n, pair in enumerate(known)])
    offers = outlook.restaurant_recommendations(t.orders, t.restaurants)
    assert most_rows(offers) <= len(known)
    assert offers.count() == 41 * 10
    assert not {(r.customer_id, r.restaurant_id) for r in offers.collect()} & set(known)
