"""Food-delivery marketplace analytics on Apache Spark.

The package turns five operational tables (customers, restaurants, riders,
food_orders, deliveries) into business reports: customer value and churn,
restaurant revenue and growth, demand by time of day and season, and rider
speed and earnings.  Every report is a lazy DataFrame built from built-in
Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.

Layout:
    schemas      declared schemas of the five tables
    session      session settings suited to the reports
    sources      Parquet and CSV readers and writers
    functions    column expressions: clock times, exact rounding, labels
    operators    reusable relational building blocks (ranking, set rules)
    plans        the reports, grouped by subject
    streaming    Structured Streaming jobs over the order and delivery feeds
    jobs         one entry point per report, taking (spark, table_folder)
"""

__all__ = ["schemas", "session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
