"""Time-series points: shaping results as points, line-protocol export, the point store
(latest value per point identity), range reads, pivots and the alarm log.

A point row is (measurement, time, tags ARRAY<STRUCT<name, value>>, field, string_value,
long_value, double_value, bool_value, batch_id, written_at); one value column is normally set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.tables import read_if_there
from vigil.sources.whole_writes import add_whole

POINT_COLUMNS = ["measurement", "time", "tags", "field", "string_value", "long_value",
                 "double_value", "bool_value"]
SIX_HOURS_MS = 6 * 3600 * 1000


def tag_text(tags: Column) -> Column:
    """Tags as 'name=value' joined by ',' in list order ('' when empty)."""
    return F.coalesce(F.array_join(F.transform(tags, lambda t: F.concat(t["name"], F.lit("="), t["value"])), ","),
                      F.lit(""))


def effective_time(points: DataFrame) -> Column:
    """The point's time, or its write time when the writer left the time to the store."""
    return F.coalesce(F.col("time"), F.col("written_at"))


def string_points(rows: DataFrame, measurement: str, time: Column, tags: list[tuple[str, Column]],
                  fields: list[tuple[str, Column]]) -> DataFrame:
    """One point per (row, field) with the field's text as string_value."""
    tag_array = F.array(*[F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in tags])
    per_field = F.array(*[F.struct(F.lit(n).alias("field"), v.cast("string").alias("string_value"))
                          for n, v in fields])
    shaped = rows.select(time.alias("time"), tag_array.alias("tags"), F.explode(per_field).alias("f"))
    return shaped.select(
        F.lit(measurement).alias("measurement"), "time", "tags", "f.field", "f.string_value",
        F.lit(None).cast("bigint").alias("long_value"), F.lit(None).cast("double").alias("double_value"),
        F.lit(None).cast("boolean").alias("bool_value"))


def alerts_to_points(alerts: DataFrame) -> DataFrame:
    """Rule alerts as 'alarm' points at the alert time, tagged by rule, key and event."""
    return string_points(
        alerts, "alarm", F.timestamp_millis("alert_ms"),
        [("rule_id", F.col("rule_id")), ("key", F.col("key")), ("event", F.col("ingest_id"))],
        [("rule_id", F.col("rule_id")), ("detail", F.col("detail"))])


def _escape(c: Column, chars: str) -> Column:
    """Backslash-escape each of `chars` (commas, spaces, equals signs)."""
    out = c
    for ch in chars:
        out = F.regexp_replace(out, ch, "\\\\" + ch)
    return out


def plain_number(d: Column) -> Column:
    """A double as plain decimal text (no exponent); integral values keep one decimal."""
    text = d.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")
    return F.coalesce(F.when(d.isNotNull() & ~F.isnan(d), trimmed), d.cast("string"))


def line_protocol(points: DataFrame) -> DataFrame:
    """One text line per point with a value: measurement[,tag=v...] field=value [ms]."""
    meas = _escape(F.col("measurement"), ", ")
    tags = F.array_join(F.transform("tags", lambda t: F.concat(
        F.lit(","), _escape(t["name"], ",= "), F.lit("="), _escape(t["value"], ",= "))), "")
    sval = F.concat(F.lit('"'), F.regexp_replace(F.regexp_replace("string_value", r"\\", r"\\\\"),
                                                 '"', '\\\\"'), F.lit('"'))
    value = F.coalesce(
        F.when(F.col("string_value").isNotNull(), sval),
        F.when(F.col("long_value").isNotNull(), F.concat(F.col("long_value").cast("string"), F.lit("i"))),
        F.when(F.col("double_value").isNotNull(), plain_number(F.col("double_value"))),
        F.when(F.col("bool_value").isNotNull(), F.col("bool_value").cast("string")))
    time = F.when(F.col("time").isNotNull(), F.concat(F.lit(" "), F.unix_millis("time").cast("string")))
    line = F.concat(meas, F.coalesce(tags, F.lit("")), F.lit(" "), _escape(F.col("field"), ",= "),
                    F.lit("="), value, F.coalesce(time, F.lit("")))
    return points.where(value.isNotNull()).select(line.alias("line"))


def _winner_order() -> Column:
    """Later batch wins, then later write, then the greatest value (nulls least)."""
    return F.struct("batch_id", "written_at", "string_value", "long_value", "double_value", "bool_value")


def latest_points(points: DataFrame) -> DataFrame:
    """The stored value of every point identity (measurement, time, tags, field)."""
    staged = points.withColumn("time", effective_time(points)).withColumn("tag_text", tag_text(F.col("tags")))
    best = F.max_by(F.struct("tags", "string_value", "long_value", "double_value", "bool_value", "batch_id"),
                    _winner_order())
    return (staged.groupBy("measurement", "time", "tag_text", "field").agg(best.alias("b"))
            .select("measurement", "time", "tag_text", "field", "b.string_value", "b.long_value",
                    "b.double_value", "b.bool_value", "b.batch_id", F.col("b.tags").alias("tags")))


def store_contents(points: DataFrame) -> DataFrame:
    """What a point store holds per (measurement, UTC day): number of point identities.

    An identity is a measurement, time, list of tags and field; a tag without a value differs from an empty one.
    """
    stored = points.select("measurement", effective_time(points).alias("time"), "tags", "field").distinct()
    return (stored.groupBy("measurement", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("points")))


def write_point_store(points: DataFrame, path: str, writer: str = "") -> bool:
    """Add points to a Parquet point store partitioned by measurement and day.

    The store is append-only: a point identity may hold several rows, and readers keep the
    winning one (later batch, then later write, then the greatest value), which is an upsert
    by identity.  A batch id that `writer` (the job's name) has stored already is left out, so
    writing it again changes nothing; other batches are written, all of them or, when the write
    fails, none.  Returns whether any was.
    """
    incoming = (points.withColumn("time", effective_time(points)).withColumn("day", F.to_date("time"))
                .withColumn("writer", F.lit(writer)))
    stored = read_if_there(points.sparkSession, path)
    if stored is not None:
        batches = stored.where(F.col("writer") == writer).select("batch_id").distinct()
        incoming = incoming.join(batches, "batch_id", "left_anti")
    if incoming.isEmpty():
        return False
    return add_whole(incoming, path, f"write_id={uuid.uuid4().hex}", ["measurement", "day"])


def read_point_store(spark, path: str) -> DataFrame:
    """The stored value of every point identity in a point store."""
    return latest_points(spark.read.parquet(path).drop("day", "writer", "write_id"))


def points_range(points: DataFrame, measurement: str = "alarm", start=None, stop=None) -> DataFrame:
    """One measurement's points with start <= t < stop; stop defaults to its greatest time and
    start to six hours before stop.  Repeated rows are kept."""
    m = points.where(F.col("measurement") == measurement).withColumn("time", effective_time(points))
    if stop is None:
        stop = m.agg(F.max("time")).first()[0]
    if stop is None:
        return m.limit(0).select("measurement", "time", "field", "string_value", "long_value",
                                 "double_value", "bool_value", "batch_id")
    stop_col = F.lit(stop).cast("timestamp")
    start_col = F.lit(start).cast("timestamp") if start is not None else stop_col - F.expr("INTERVAL 6 HOURS")
    return m.where((F.col("time") >= start_col) & (F.col("time") < stop_col)).select(
        "measurement", "time", "field", "string_value", "long_value", "double_value", "bool_value", "batch_id")


def pivot_alarms(latest: DataFrame) -> DataFrame:
    """Alarm fields as columns, one row per (time, tag_text)."""
    a = latest.where(F.col("measurement") == "alarm")

    def pick(field: str, value: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.col(value)))

    return a.groupBy("time", "tag_text").agg(
        pick("detail", "string_value").alias("detail"), pick("rule_id", "string_value").alias("rule_id"),
        pick("is_created", "bool_value").alias("is_created"), pick("value", "double_value").alias("value"))


def numbered(df: DataFrame, time: str, order: list[Column], out: str = "rank", bucket_s: int = 60) -> DataFrame:
    """Number rows 1..n, the latest `time` first and then by `order`.

    Rows are numbered within time buckets, each by itself; the rows of later buckets, counted once
    per bucket, go before.
    """
    bucketed = df.withColumn("__bucket", F.floor(F.unix_seconds(time) / bucket_s))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    later = Window.orderBy(F.desc("__bucket")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("__bucket").alias("__b"), F.coalesce(F.sum("__n").over(later), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(F.desc(time), *order))
    return (bucketed.withColumn("__within", within).join(before, F.col("__bucket").eqNullSafe(F.col("__b")))
            .withColumn(out, (F.col("__before") + F.col("__within")).cast("long"))
            .drop("__bucket", "__b", "__before", "__within"))
