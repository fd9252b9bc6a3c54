"""Incident and house-price risk analytics on Spark.

The package turns a raw incident feed and a quarterly house-price index feed into a
dimensional warehouse with checked keys, a country-year risk mart with investment
signals, per-country incident forecasts from two tree-ensemble families, and the
reports, snapshots and audit records that go with them.  Every operator is a plain
``DataFrame -> DataFrame`` function; input and output locations are arguments.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
