"""The shapes demo: envelope files of shape events and rules keyed by Boolean predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.frames import split_by_bucket
from vigil.operators.time_frames import TimeFrames
from vigil.sources import decode
from vigil.sources.tables import read_table

# The demo's three rules: (rule id, Boolean key predicates, time frame in ms, condition over
# sx = sum(x) and sy = sum(y) of the frame).
SHAPE_RULES = [
    (1, ["shape = 'circle'"], 3000, "sx > 8"),
    (2, ["border = 'red'"], 10000, "sx > 4 AND sy > 6"),
    (3, ["border = 'red'", "color = 'violet'"], 30000, "sx >= 4 OR sy > 5"),
]


def shape_rule_alerts(events: DataFrame, rules=SHAPE_RULES) -> DataFrame:
    """Each rule over the events passing all its predicates, framed by time; firing rows."""
    entries = []
    for rule_id, keys, window, _ in rules:
        test = " AND ".join(f"coalesce(({k}), false)" for k in keys)
        entries.append(f"CASE WHEN {test} THEN {rule_id} END")
    staged = (events.withColumn("__eid", F.struct("batch_id", "pos"))
              .selectExpr("*", f"explode(filter(array({', '.join(entries)}), x -> x IS NOT NULL)) AS rule_id"))
    frames = TimeFrames(staged, "rule_id", ["rule_id", "__part"], "event_ms", "__eid")
    sums = {c: [frames.measure(f"sum({c})", window, [rule_id]) for rule_id, _, window, _ in rules][0] for c in ("x", "y")}
    dealt = frames.in_blocks(staged.select("rule_id", "batch_id", "pos", "event_ms", "__eid", "x", "y"), {rule_id: window for rule_id, _, window, _ in rules})
    dealt = split_by_bucket(dealt, ["rule_id"], None, "event_ms", "__eid")
    over = "OVER (PARTITION BY rule_id, __part ORDER BY event_ms, __eid)"
    once = dealt.selectExpr("*", f"lag(__eid) {over} AS __prev").where("__prev IS NULL OR __prev != __eid")
    out = frames.with_parts(once).where("__home").selectExpr(
        "rule_id", "batch_id", "pos", "event_ms", *[f"CAST({value} AS BIGINT) AS s{c}" for c, value in sums.items()])
    conds = " ".join(f"WHEN {rule_id} THEN coalesce({cond}, false)" for rule_id, _, _, cond in rules)
    return (out.selectExpr("*", f"CASE rule_id {conds} END AS __fires").where("__fires")
            .select(F.col("rule_id").cast("int").alias("rule_id"), "batch_id", "pos", "event_ms", "sx", "sy"))


def shape_rule_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end shapes demo: load envelopes, time elements, run the shape rules."""
    events = decode.load_shape_envelopes(read_table(spark, root, "shape_batches"))
    return shape_rule_alerts(events)
