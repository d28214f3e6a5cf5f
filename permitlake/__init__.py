"""permitlake: permit-auction analytics on Spark.

Ingests landed results-feed responses and reference documents, cleans them into a star schema
(a monthly auction fact with date, category and car-reference dimensions), checks its keys and
constraints, loads it into a warehouse and answers questions about prices, seasonality and
eligible car models. Every job is a DataFrame plan, so it runs unchanged from a laptop to a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
