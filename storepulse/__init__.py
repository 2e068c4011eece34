"""storepulse: clickstream analytics for an electronics web store, on Spark.

The library counts shopper events (views, carts, purchases) per brand, per
event type and per top-level product category, over batch exports and over a
live message stream, and keeps the results as report tables, a count history,
an analytics message stream and a rolling series for dashboards.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so the same code runs on a static export and inside a
Structured Streaming query.
"""

__version__ = "0.1.0"
