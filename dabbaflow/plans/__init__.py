"""The reports, grouped by subject.

Each report is a function from DataFrames and parameters to a lazy
DataFrame.  Reports never collect, cache or change session settings.
Facts are aggregated by their foreign key before a dimension is joined, so
a hot restaurant or customer is combined map-side instead of skewing the
join, and dimension joins broadcast only when Spark measures the side as
small at run time.
"""
