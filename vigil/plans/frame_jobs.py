"""Frame measurements over the uplink landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.parsing import DECIMAL_TEXT
from vigil.operators import frames as fr
from vigil.operators import metrics
from vigil.sources.tables import once_per, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "uplinks")


def time_frame_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: same-device uplinks in its trailing 3, 10 and 30 s frames."""
    return fr.time_frame_sizes(_raw(spark, root), [3000, 10000, 30000])


def count_frame_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: size and oldest member of its last-1 and last-5 frames."""
    return fr.count_frame_sizes(_raw(spark, root), [1, 5])


def _reading_sql(name: str) -> str:
    pattern = DECIMAL_TEXT.replace("\\", "\\\\")
    return (f"CASE WHEN try_element_at(object, '{name}') RLIKE '{pattern}' "
            f"THEN try_cast(trim(try_element_at(object, '{name}')) AS DOUBLE) END")


def frame_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: 30 s temperature sum and last-5 humidity sum of its device."""
    ev = _raw(spark, root).select("ingest_id", "received_at", "devEUI", "object")
    out = fr.framed(ev, ["devEUI"], [
        ("temp_sum_30s", f"sum({_reading_sql('temperature')})", fr.time_frame(30000)),
        ("hum_sum_last5", f"sum({_reading_sql('humidity')})", fr.count_frame(5))])
    return out.select("ingest_id", "temp_sum_30s", "hum_sum_last5")


def busiest_gateway(uplinks: DataFrame):
    """The gateway heard in the most uplinks (ties: smallest id)."""
    g = (uplinks.select("ingest_id", F.explode(F.array_distinct(F.transform("rxInfo", lambda x: x["gatewayID"]))).alias("g"))
         .where(F.col("g").isNotNull()).groupBy("g").agg(F.count_distinct("ingest_id").alias("n")))
    row = g.orderBy(F.desc("n"), "g").first()
    return row[0] if row else None


def frame_counts(spark: SparkSession, root: str, gateway: str | None = None) -> DataFrame:
    """Per uplink heard by the gateway: uplinks it heard in the trailing 30 s, and open doors."""
    up = _raw(spark, root)
    g = gateway if gateway is not None else busiest_gateway(up)
    heard = up.where(F.exists("rxInfo", lambda x: x["gatewayID"] == F.lit(g))).select(
        "ingest_id", "received_at", "object", F.lit(g).alias("__gw"))
    out = fr.framed(heard, ["__gw"], [
        ("n", "count(1)", fr.time_frame(30000)),
        ("n_open", "count_if(try_element_at(object, 'doorStatus') = 'open')", fr.time_frame(30000))])
    return out.select("ingest_id", "n", "n_open")


def frame_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: ids in its 10 s same-device frame, newest first."""
    return fr.frame_evidence(_raw(spark, root), 10000)


def frame_head_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: the readings single-event rules test, as stored text."""
    names = [("door_status", "doorStatus"), ("water_leak", "waterLeak"), ("in_trip", "inTrip"),
             ("speed", "speed"), ("illuminance", "illuminance"), ("occupancy", "occupancy")]
    ev = once_per(_raw(spark, root), "ingest_id")
    return ev.select("ingest_id", *[F.try_element_at("object", F.lit(k)).alias(a) for a, k in names])


def gateway_lookup(spark: SparkSession, root: str, gateway: str | None = None) -> DataFrame:
    """Per uplink heard by the gateway: its rssi, snr and latitude at that gateway."""
    up = _raw(spark, root)
    g = gateway if gateway is not None else busiest_gateway(up)
    ev = once_per(up.where(F.exists("rxInfo", lambda x: x["gatewayID"] == F.lit(g))), "ingest_id")
    hit = F.filter("rxInfo", lambda x: x["gatewayID"] == F.lit(g))[0]
    return ev.select("ingest_id", hit["rssi"].alias("rssi"), hit["loRaSNR"].alias("snr"),
                     hit["location"]["latitude"].alias("latitude"))


def gateway_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and 30 s window: uplinks heard, devices and best signal."""
    return metrics.gateway_traffic(_raw(spark, root))


# Reference SQL (DuckDB dialect, tables as views): frame sizes by brute-force self-join.
TIME_FRAME_SIZES_SQL = """
WITH e AS (SELECT ingest_id, received_at, devEUI FROM uplinks
           QUALIFY row_number() OVER (PARTITION BY ingest_id ORDER BY ingest_id) = 1),
     w AS (SELECT unnest([3000, 10000, 30000]) AS window_ms)
SELECT a.ingest_id, CAST(w.window_ms AS BIGINT) AS window_ms, count(*) AS frame_size
FROM e a CROSS JOIN w
JOIN e b ON b.devEUI IS NOT DISTINCT FROM a.devEUI
        AND b.received_at BETWEEN a.received_at - w.window_ms AND a.received_at
GROUP BY a.ingest_id, w.window_ms
"""

# Reference SQL: last-N frames through per-key row numbers.
COUNT_FRAME_SIZES_SQL = """
WITH e AS (SELECT ingest_id, received_at, devEUI FROM uplinks
           QUALIFY row_number() OVER (PARTITION BY ingest_id ORDER BY ingest_id) = 1),
     r AS (SELECT *, row_number() OVER (PARTITION BY devEUI ORDER BY received_at, ingest_id) AS rn FROM e),
     n AS (SELECT unnest([1, 5]) AS event_count)
SELECT a.ingest_id, CAST(n.event_count AS INTEGER) AS event_count,
       CAST(least(n.event_count, a.rn) AS BIGINT) AS frame_size, b.ingest_id AS oldest_id
FROM r a CROSS JOIN n
JOIN r b ON b.devEUI IS NOT DISTINCT FROM a.devEUI AND b.rn = greatest(a.rn - n.event_count + 1, 1)
"""

# Reference SQL: receptions per gateway and 30 s window.
GATEWAY_TRAFFIC_SQL = """
WITH rx AS (SELECT ingest_id, devEUI, received_at, unnest(rxInfo) AS g FROM uplinks)
SELECT g.gatewayID AS gatewayID,
       make_timestamp(CAST((floor(received_at / 30000) * 30000 + 30000) * 1000 AS BIGINT)) AS window_end,
       count(DISTINCT ingest_id) AS uplinks, count(DISTINCT devEUI) AS devices, max(g.rssi) AS best_rssi
FROM rx WHERE g.gatewayID IS NOT NULL GROUP BY 1, 2
"""
