"""vigil: rule-driven alerting and windowed metrics over device uplinks and change feeds, on Spark.

Rules are rows of data holding Spark SQL expressions.  Every job is a composition of
DataFrame operations (projections, joins, windows, aggregations, Structured Streaming),
so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["session"]
