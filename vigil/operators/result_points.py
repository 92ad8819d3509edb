"""Job results shaped as time-series points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.points import read_point_store, write_point_store
from vigil.sources.tables import read_if_there


def _long_points(rows: DataFrame, measurement: str, time_col, fields: list[tuple[str, str]],
                 tags: list[tuple[str, str]] | None = None) -> DataFrame:
    """Points with one field per (field name, column); the value column follows the column type."""
    types = dict(rows.dtypes)
    tag_arr = F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).cast("string").alias("value"))
                        for n, c in (tags or [])]).cast("array<struct<name:string,value:string>>")
    per = []
    for name, c in fields:
        t = types[c]
        per.append(F.struct(
            F.lit(name).alias("field"),
            (F.col(c).cast("string") if t == "string" else F.lit(None).cast("string")).alias("string_value"),
            (F.col(c).cast("long") if t in ("bigint", "int") else F.lit(None).cast("long")).alias("long_value"),
            (F.col(c).cast("double") if t == "double" else F.lit(None).cast("double")).alias("double_value"),
            (F.col(c) if t == "boolean" else F.lit(None).cast("boolean")).alias("bool_value")))
    return rows.select(F.lit(measurement).alias("measurement"), time_col.alias("time"), tag_arr.alias("tags"),
                       F.explode(F.array(*per)).alias("p")).select("measurement", "time", "tags", "p.*")


def mean_temperature_points(result: DataFrame) -> DataFrame:
    """avg_temperature points: the integer mean as text, at the window's last millisecond."""
    shaped = result.select(F.timestamp_millis("point_ms").alias("t"),
                           F.col("int_mean").cast("string").alias("value"))
    return _long_points(shaped, "avg_temperature", F.col("t"), [("value", "value")])


def alarm_points(result: DataFrame) -> DataFrame:
    """Template alarm points tagged by device and alarm, with their fields."""
    return _long_points(result, "alarm", F.timestamp_millis("alert_ms"),
                        [("AlarmName", "alarm_name"), ("Expression", "expression"),
                         ("CurrentValue", "current_value"), ("IsCreated", "is_created"),
                         ("Emails", "emails"), ("PhoneNumbers", "phones")],
                        [("device", "device_id"), ("alarm", "alarm_name"), ("event", "ingest_id")])


def rule_alarm_points(result: DataFrame) -> DataFrame:
    """Rule alarm points tagged by rule, key and event."""
    return _long_points(result, "alarm", F.timestamp_millis("alert_ms"),
                        [("rule_id", "rule_id"), ("detail", "detail")],
                        [("rule_id", "rule_id"), ("key", "key"), ("event", "ingest_id")])


def change_points(result: DataFrame) -> DataFrame:
    """top_site (hashtag, count), change_rate and change_total points at window ends."""
    top = _long_points(result.where("metric = 'top_site'"), "top_site", F.col("window_end"),
                       [("hashtag", "site"), ("count", "count")])
    rate = _long_points(result.where("metric = 'change_rate'"), "change_rate", F.col("window_end"),
                        [("count", "count")])
    total = _long_points(result.where("metric = 'change_total'"), "change_total", F.col("window_end"),
                         [("count", "count")])
    return top.unionByName(rate).unionByName(total)


def bundle_alarm_points(result: DataFrame) -> DataFrame:
    return _long_points(result, "alarm", F.timestamp_millis("event_ms"),
                        [(name, column) for name, column in (("name", "name"), ("severity", "severity"), ("jsonPath", "json_path"))
                         if column in result.columns],
                        [("device", "devEUI"), ("bundle", "bundle_id"), ("alert", "alert_pos"),
                         ("event", "ingest_id")])


def device_rate_points(result: DataFrame) -> DataFrame:
    """device_rate points: uplinks per second, at the end of the second."""
    return _long_points(result, "device_rate", F.col("window_end"), [("count", "count")])


def correct_alarms(repairs: DataFrame, store: str) -> bool:
    """Bring the rule alarms of a point store in line with `rule_history.late_differences`; returns whether anything changed.

    Missed and reframed alarms are written anew.  Points of withdrawn alarms lose their values, so they show
    nowhere.  What the store holds already is left out, so the same repair again changes nothing.
    """
    spark = repairs.sparkSession
    gone = rule_alarm_points(repairs.where("change = 'withdrawn'")).withColumn("string_value", F.lit(None).cast("string"))
    wanted = rule_alarm_points(repairs.where("change <> 'withdrawn'")).unionByName(gone)
    known = read_if_there(spark, store)
    batch = 0
    if known is not None:
        held = read_point_store(spark, store).select("measurement", "time", "tags", "field", F.col("string_value").alias("held"), F.lit(True).alias("there"))
        wanted = wanted.join(held, ["measurement", "time", "tags", "field"], "left").where("there IS NULL OR NOT (held <=> string_value)").drop("held", "there")
        batch = known.agg(F.max("batch_id")).first()[0] + 1
    return write_point_store(wanted.withColumn("batch_id", F.lit(batch).cast("long")).withColumn("written_at", F.current_timestamp()), store, "repair")
