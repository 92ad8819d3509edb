"""Time frames put together from blocks equal frames walked event by event, and aren't walked."""

from pyspark.sql import functions as F

from vigil.operators.time_frames import TimeFrames

MEASURES = ["count(*)", "count(v)", "sum(v)", "avg(v)", "min(v)", "max(v) - min(v)", "sum(CAST(v AS DECIMAL(9,2)))"]


def _measured(spark, lengths, measures):
    rows = spark.range(400).select(
        "id", (F.col("id") % 2).cast("int").alias("g"), F.floor(F.col("id") * F.col("id") / 97).cast("long").alias("t"),
        F.when(F.col("id") % 7 != 3, F.col("id") * 37 % 101).alias("v"))
    frames = TimeFrames(rows, "g", ["g", "__part"], "t", "id")
    values = [frames.measure(sql, ms, [g]) for g, ms in lengths.items() for sql in measures]
    got = frames.with_parts(frames.in_blocks(rows, lengths)).selectExpr("g", "id", "__home", *[f"{v} AS m{i}" for i, v in enumerate(values)]).where("__home").drop("__home")
    return rows, frames, got


def test_values_equal_those_of_walked_frames(spark):
    lengths = {0: 0, 1: 250}
    rows, frames, got = _measured(spark, lengths, MEASURES)
    assert not frames.walks and "RangeFrame, -" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.id: r for r in rows.collect()}
    for r in got.collect():
        inside = [e for e in rows.values() if e.g == r.g and r_time(rows, r) - lengths[r.g] <= e.t <= r_time(rows, r)]
        v = [e.v for e in inside if e.v is not None]
        want = [len(inside), len(v), *([sum(v), sum(v) / len(v), min(v), max(v) - min(v), sum(v)] if v else [None] * 5)]
        at = 2 + len(MEASURES) * r.g
        assert list(r[at:at + len(MEASURES)]) == want


def r_time(rows, r):
    return rows[r.id].t


def test_other_aggregates_walk_their_frame(spark):
    rows, frames, got = _measured(spark, {0: 100, 1: 100}, ["collect_set(id)"])
    assert frames.walks
    rows = {r.id: r for r in rows.collect()}
    for r in got.collect():
        assert set(r[2 + r.g]) == {e.id for e in rows.values() if e.g == r.g and rows[r.id].t - 100 <= e.t <= rows[r.id].t}
