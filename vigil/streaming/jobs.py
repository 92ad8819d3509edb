"""Streaming jobs.

Sinks are Parquet tables partitioned by micro-batch id.  A batch becomes visible as a whole, so a
micro-batch replayed after a failure either finds its output and writes nothing, or writes all of it:
restarts from the checkpoint neither lose nor repeat rows, and nothing already written is ever removed.
Copies of an event are left out where it lands (`vigil.streaming.admission`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from vigil.operators import metrics, rule_engine
from vigil.operators.points import write_point_store
from vigil.operators.result_points import rule_alarm_points
from vigil.operators.rule_engine import fan_out_populations, populations
from vigil.operators.rules import RuleBook
from vigil.sources import decode
from vigil.sources.tables import read_if_there
from vigil.sources.whole_writes import add_whole
from vigil.streaming.admission import WATERMARK_DELAY

LATENESS_MS = 300_000


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Add one micro-batch's rows as a whole; nothing is written when the batch is there already.

    Every batch also gets a marker row, so a batch with no output rows is still known to be written.
    """
    marker = df.sparkSession.createDataFrame([(True,)], "__batch_marker BOOLEAN")
    rows = df.withColumn("__batch_marker", F.lit(False)).unionByName(marker, allowMissingColumns=True)
    add_whole(rows, path, f"batch_id={batch_id}", partition_by)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a batch-partitioned sink (markers removed)."""
    table = read_if_there(spark, path)
    if table is None:
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    return table.where(~F.col("__batch_marker")).drop("__batch_marker")


def add_points(spark: SparkSession, table: str, batch_id: int, shape, store: str) -> None:
    """Add what a batch has stored in `table` to a point store, once."""
    stored = spark.read.parquet(table).where((F.col("batch_id") == batch_id) & ~F.col("__batch_marker")).drop("__batch_marker")
    points = shape(stored).withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("written_at", F.current_timestamp())
    write_point_store(points, store, table)


def run(query_writer, trigger: dict | None = None, wait: bool = True):
    """Start a configured DataStreamWriter; by default wait until it has drained its input.

    `trigger` is passed to DataStreamWriter.trigger (default: availableNow).  With
    wait=False the running query is returned, for callers that stop it themselves.
    """
    q = query_writer.trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        q.awaitTermination()
    return q


# -- ingest ---------------------------------------------------------------------------------

@dataclass
class IngestPaths:
    landed: str
    quarantine: str
    checkpoint: str


def ingest_uplinks(messages: DataFrame, paths: IngestPaths, trigger: dict | None = None, wait: bool = True):
    """Typed landing of raw uplink messages; bad messages are quarantined with raw text and reason.

    A message lands once, however late it comes: copies carry the same arrival time, so a batch is
    compared with what earlier batches have stored for its range of arrival times.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["msg_id"])
        span = batch.agg(F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last")).first()
        for path in (paths.landed, paths.quarantine):
            stored = read_if_there(spark, path)
            if stored is not None and span.first is not None:
                seen = stored.where((F.col("batch_id") < batch_id) & F.col("kafka_ts").between(F.lit(span.first), F.lit(span.last)))
                new = new.join(seen.select("msg_id"), "msg_id", "left_anti")
        decoded = decode.decode_uplinks(new).persist()
        landed = decoded.where("good").withColumn("event_date", F.to_date(F.timestamp_millis("received_at")))
        write_batch(landed.drop("value", "good"), paths.landed, batch_id, ["event_date"])
        bad = decoded.where("NOT good").select(
            "msg_id", "kafka_ts", F.col("value").alias("raw"),
            F.when(F.col("value").isNull(), "null").when(~decode.is_json_object(F.col("value")), "not_object")
            .otherwise("no_received_at").alias("reason"))
        write_batch(bad, paths.quarantine, batch_id)
        decoded.unpersist()

    return run(messages.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint), trigger, wait)


def ingest_status(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """One row per message id landed or quarantined."""
    landed = read_sink(spark, paths.landed, "msg_id BIGINT, devEUI STRING, received_at BIGINT").select(
        "msg_id", F.lit("landed").alias("status"), "devEUI", "received_at")
    bad = read_sink(spark, paths.quarantine, "msg_id BIGINT").select(
        "msg_id", F.lit("quarantined").alias("status"), F.lit(None).cast("string").alias("devEUI"),
        F.lit(None).cast("long").alias("received_at"))
    return landed.unionByName(bad)


# -- values of windows -----------------------------------------------------------------------

def messages_per_second(landed: DataFrame) -> DataFrame:
    """Messages per second of arrival."""
    return (landed.withWatermark("kafka_ts", "1 day").groupBy(F.window("kafka_ts", "1 second").alias("w")).agg(F.count("*").alias("count"))
            .select(F.col("w.end").alias("window_end"), "count"))


def open_means(uplinks: DataFrame) -> DataFrame:
    """Mean temperature over 30 s windows sliding by 5 s, in update mode the whole current value of each."""
    readings = metrics.temperature_readings(uplinks).withWatermark("ts", WATERMARK_DELAY)
    return metrics.sliding_mean(readings, "ts", "v")


# -- rule alerts ------------------------------------------------------------------------------

@dataclass
class AlertPaths:
    alerts: str
    state: str
    checkpoint: str
    points: str | None = None  # a point store that gets the alerts as well


def _latest_state(spark: SparkSession, state_path: str, before: int, schema) -> tuple[DataFrame, int | None]:
    """History and clock written by the last committed batch before `before`."""
    table = read_if_there(spark, state_path)
    if table is None:
        return spark.createDataFrame([], schema), None
    last = table.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema), None
    st = table.where((F.col("batch_id") == last) & ~F.col("__batch_marker")).drop("batch_id")
    clock = st.agg(F.max("__clock")).first()[0]
    return st.select(*[F.col(f.name) for f in schema.fields]), clock


def _retain(book: RuleBook, rows: DataFrame, watermark: int, bucket_ms: int) -> DataFrame:
    """Keep what later frames can still need.

    Every event still to be evaluated, and every future event that is not late, has
    received_at >= watermark.  Their time frames reach back at most the widest window, so all
    rows from (watermark - widest window) on are kept; their last-N frames may reach further,
    so per population and label the N newest rows before that cut are kept as well.
    """
    cond = book.valid("condition")
    wmax = max([r.frame[1] for r in cond if r.frame[0] == "range"] or [0])
    cut = watermark - wmax
    keep = rows.where((~F.col("__done")) | (F.col("received_at") >= F.lit(cut)))
    pops = [p for p in populations(cond) if p.needs_key_order]
    if not pops:
        return keep
    older = rows.where(F.col("__done") & (F.col("received_at") < F.lit(cut)))
    counted = fan_out_populations(older, pops, bucket_ms)
    kmax = {p.index: max(r.frame[1] for r in p.rows if r.frame[0] == "rows") for p in pops}
    limit = F.lit(0)
    for idx, k in kmax.items():
        limit = F.when(F.col("__pop") == idx, F.lit(k)).otherwise(limit)
    newest = (counted.selectExpr("*", "row_number() OVER (PARTITION BY __pop, __label "
                                      "ORDER BY received_at DESC, ingest_id DESC) AS __rk")
              .where(F.col("__rk") <= limit).select("ingest_id").distinct())
    extra = older.join(newest, "ingest_id", "left_semi")
    return keep.unionByName(extra)


def stream_rule_alerts(uplinks: DataFrame, rules: DataFrame, paths: AlertPaths,
                       trigger: dict | None = None, bucket_ms: int = 3_600_000,
                       live_rules: bool = False, wait: bool = True):
    """Rule alerts over a stream of landed uplinks that are not late (`admission.timely_events`).

    Each micro-batch: add its uplinks to the retained history, evaluate the events the
    watermark has passed (their frames can no longer change), emit their alerts, and write the
    trimmed history for the next batch.  With `live_rules` the rule log is re-read every batch,
    so new versions apply without a restart.
    """
    load_rules = rules if callable(rules) else (lambda: rules)
    fixed_book = None if live_rules else RuleBook.load(load_rules(), uplinks.limit(0))
    schema = uplinks.schema
    st_schema = StructType(list(schema.fields)).add("__done", BooleanType()).add("__clock", LongType())

    def sink(batch: DataFrame, batch_id: int, final: bool = False) -> None:
        # One rule snapshot per micro-batch: re-read the rule log when rules are live.
        book = fixed_book or RuleBook.load(load_rules(), batch.limit(0))
        history, clock = _latest_state(batch.sparkSession, paths.state, batch_id, st_schema)
        newest = batch.agg(F.max("received_at")).first()[0]
        new_clock = max([c for c in (clock, newest) if c is not None], default=None)
        everything = history.drop("__clock").unionByName(batch.withColumn("__done", F.lit(False))).persist()
        watermark = (new_clock - LATENESS_MS) if new_clock is not None else None
        ready = everything.where(~F.col("__done") & (F.lit(final) | (F.col("received_at") < F.lit(watermark))))
        held: list = []
        alerts = rule_engine.rule_alerts(everything.drop("__done"), book, bucket_ms, held=held)
        alerts = alerts.join(ready.select("ingest_id"), "ingest_id", "left_semi")
        write_batch(alerts, paths.alerts, batch_id)
        if paths.points:
            add_points(batch.sparkSession, paths.alerts, batch_id, rule_alarm_points, paths.points)
        for cached in held:
            cached.unpersist()
        marked = everything.join(ready.select("ingest_id").withColumn("__now", F.lit(True)), "ingest_id", "left") \
            .withColumn("__done", F.col("__done") | F.coalesce("__now", F.lit(False))).drop("__now")
        kept = _retain(book, marked, watermark if watermark is not None else 0, bucket_ms)
        write_batch(kept.withColumn("__clock", F.lit(new_clock).cast("long")), paths.state, batch_id)
        everything.unpersist()

    writer = uplinks.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    q = run(writer, trigger, wait)
    return q, sink


def drain_rule_alerts(spark: SparkSession, schema, sink, paths: AlertPaths) -> None:
    """At the end of a finite replay, evaluate the events still held back by the watermark.

    Runs the batch step once more with no new rows and the final flag, under the next batch id.
    """
    last = last_batch(spark, paths.state)
    if last is None:
        return
    sink(spark.createDataFrame([], schema), int(last) + 1, final=True)


def last_batch(spark: SparkSession, path: str) -> int | None:
    table = read_if_there(spark, path)
    return None if table is None else table.agg(F.max("batch_id")).first()[0]


