"""Point store batches, ranking over many partitions, history kept at a cut, and late messages."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.operators import points
from vigil.operators.frames import retained_history
from vigil.operators.sequence import with_prev_value
from vigil.streaming.jobs import IngestPaths, ingest_status, ingest_uplinks

POINT = ("measurement string, time timestamp, tags array<struct<name:string,value:string>>, field string, string_value string, "
         "long_value bigint, double_value double, bool_value boolean, batch_id bigint, written_at timestamp")
T = dt.datetime(2024, 3, 1)


def _point(measurement, value, batch):
    return (measurement, T, [], "value", None, value, None, None, batch, T)


def test_jobs_share_a_store_and_known_batches_are_left_out(spark, tmp_path):
    store = str(tmp_path / "points")
    write = lambda rows, job: points.write_point_store(spark.createDataFrame(rows, POINT), store, job)
    assert write([_point("a", 1, 0)], "first")
    assert write([_point("b", 2, 0)], "second")
    assert not write([_point("a", 9, 0)], "first")
    assert write([_point("a", 9, 0), _point("a", 3, 1)], "first")
    found = {(row.measurement, row.long_value) for row in points.read_point_store(spark, store).collect()}
    assert found == {("a", 3), ("b", 2)}


def test_ranks_have_no_gaps_over_many_partitions(spark):
    rows = spark.range(20_000).select((F.lit(T) + F.make_dt_interval(secs=F.pmod(F.xxhash64("id"), F.lit(5000)))).alias("time"), "id")
    ranked = points.numbered(rows.repartition(13), "time", [F.col("id").asc()]).collect()
    want = sorted(((row.time, row.id) for row in rows.collect()), key=lambda x: (-x[0].timestamp(), x[1]))
    assert [(row.time, row.id) for row in sorted(ranked, key=lambda row: row["rank"])] == want
    assert sorted(row["rank"] for row in ranked) == list(range(1, 20_001))


def test_history_keeps_null_keys_apart(spark):
    rows = [(i, 1000 * i, device) for i, device in enumerate(["x", None, "y", None, "x", "x", None, "x"])]
    events = spark.createDataFrame(rows, "ingest_id bigint, received_at bigint, devEUI string")
    kept = {row.ingest_id: row.devEUI for row in retained_history(events, 7000, 1000, 2).collect()}
    assert kept == {7: "x", 5: "x", 6: None, 3: None, 2: "y"}


def test_previous_value_of_a_null_key_across_buckets(spark):
    rows = spark.createDataFrame([(None, 0, 1), (None, 10_000, 2), ("a", 5, 3)], "k string, t bigint, v bigint")
    found = {row.v: row.before for row in with_prev_value(rows, ["k"], "t", "v", "v", "before", bucket_ms=1000).collect()}
    assert found == {1: None, 2: 1, 3: None}


def test_a_late_message_lands_once(spark, tmp_path):
    source = str(tmp_path / "source")
    schema = "msg_id bigint, topic string, kafka_partition int, kafka_ts timestamp, value string"
    message = lambda i, hour: (i, "t", 0, T + dt.timedelta(hours=hour), '{"devEUI": "a", "received_at": %d}' % i)
    paths = IngestPaths(*(str(tmp_path / name) for name in ("landed", "quarantine", "checkpoint")))
    for rows in ([message(1, 5), message(2, 5)], [message(3, 1), message(2, 5), (4, "t", 0, T, None)], [message(3, 1), message(5, 6)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        ingest_uplinks(spark.readStream.schema(schema).parquet(source), paths)
    found = sorted((row.msg_id, row.status) for row in ingest_status(spark, paths).collect())
    assert found == [(1, "landed"), (2, "landed"), (3, "landed"), (4, "quarantined"), (5, "landed")]
