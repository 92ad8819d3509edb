"""Jobs over the stored time-series points."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import points as pts
from vigil.session import scratch_path
from vigil.sources.tables import read_table

DASHBOARD_MEASUREMENTS = ("top_site", "change_rate", "change_total")


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


def export_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Stored points as line-protocol text."""
    return pts.line_protocol(_points(spark, root))


def write_points_store(spark: SparkSession, root: str) -> DataFrame:
    """Point identities that a new store holds per measurement and day after every point was written to it.

    The store is made in the shared checkpoint folder; a lasting one is written by `vigil.plans.runner`.
    """
    store = scratch_path(spark, f"points-{uuid.uuid4().hex}")
    pts.write_point_store(_points(spark, root), store)
    stored = spark.read.schema(_points(spark, root).schema).parquet(store)
    return pts.store_contents(stored)


def latest_points(spark: SparkSession, root: str) -> DataFrame:
    """The last written value of every point."""
    return pts.latest_points(_points(spark, root)).drop("tags")


def points_range(spark: SparkSession, root: str, measurement: str = "alarm", start=None, stop=None) -> DataFrame:
    """One measurement's points in [start, stop); by default the last six hours."""
    return pts.points_range(_points(spark, root), measurement, start, stop)


def pivot_points(spark: SparkSession, root: str) -> DataFrame:
    """Alarm fields as columns per time and tag set."""
    return pts.pivot_alarms(pts.latest_points(_points(spark, root)))


def alarm_log(spark: SparkSession, root: str, start=None, stop=None) -> DataFrame:
    """Alarms in a time range with fields merged, newest first, ranked."""
    p = _points(spark, root)
    alarms = p.where(F.col("measurement") == "alarm")
    if stop is None:
        stop = alarms.agg(F.max(pts.effective_time(alarms))).first()[0]
    stop_col = F.lit(stop).cast("timestamp")
    start_col = F.lit(start).cast("timestamp") if start is not None else stop_col - F.expr("INTERVAL 6 HOURS")
    piv = pts.pivot_alarms(pts.latest_points(p)).where((F.col("time") >= start_col) & (F.col("time") < stop_col))
    ranked = pts.numbered(piv, "time", [F.col("tag_text").asc()])
    return ranked.select("rank", "time", "tag_text", "rule_id", "detail", "is_created")


def change_dashboard_series(spark: SparkSession, root: str, start=None, stop=None) -> DataFrame:
    """Change-rate, total and top-site series over a time range, one wide row per time."""
    p = _points(spark, root)
    if stop is None:
        stop = p.agg(F.max("time")).first()[0]
    stop_col = F.lit(stop).cast("timestamp")
    start_col = F.lit(start).cast("timestamp") if start is not None else stop_col - F.expr("INTERVAL 6 HOURS")
    sel = p.where(F.col("measurement").isin(*DASHBOARD_MEASUREMENTS) & F.col("time").isNotNull()
                  & (F.col("time") >= start_col) & (F.col("time") < stop_col))
    latest = pts.latest_points(sel)
    return latest.groupBy("measurement", "time", "tag_text").agg(
        F.max(F.when(F.col("field") == "hashtag", F.col("string_value"))).alias("hashtag"),
        F.max(F.when(F.col("field") == "count", F.col("long_value"))).alias("count"))


# Reference SQL (DuckDB): the winning row per point identity.
LATEST_POINTS_SQL = """
WITH p AS (SELECT *, coalesce(time, written_at) AS t,
                  coalesce(array_to_string(list_transform(tags, lambda x: x.name || '=' || x.value), ','), '') AS tag_text
           FROM metric_points)
SELECT measurement, t AS time, tag_text, field, string_value, long_value, double_value, bool_value, batch_id
FROM p
QUALIFY row_number() OVER (PARTITION BY measurement, t, tag_text, field
    ORDER BY batch_id DESC, written_at DESC, string_value DESC NULLS LAST, long_value DESC NULLS LAST,
             double_value DESC NULLS LAST, bool_value DESC NULLS LAST) = 1
"""
