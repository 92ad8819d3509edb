"""The twelve demo shape events and three rules raise exactly five alerts."""

import datetime as dt
import json

from vigil.plans.shape_jobs import shape_rule_alerts
from vigil.sources.decode import load_shape_envelopes, unreadable_envelopes

DEMO = [("square", "red", 4, 3, "violet"), ("pentagon", "black", 4, 5, "green"), ("triangle", "black", 8, 4, "red"),
        ("pentagon", "black", 4, 2, "blue"), ("pentagon", "black", 8, 2, "violet"), ("circle", "red", 3, 8, "blue"),
        ("circle", "black", 1, 7, "blue"), ("circle", "black", 5, 9, "red"), ("hexagon", "red", 6, 5, "violet"),
        ("hexagon", "black", 7, 2, "green"), ("pentagon", "black", 6, 8, "red"), ("hexagon", "black", 6, 2, "blue")]


def _files(spark, bodies):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t0, f"inbox/{i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch_id BIGINT, published_at TIMESTAMP, source STRING, body STRING")


def test_demo_raises_five_alerts(spark):
    body = json.dumps({"data": [dict(shape=s, border=b, x=x, y=y, color=c) for s, b, x, y, c in DEMO]})
    events = load_shape_envelopes(_files(spark, [body]))
    got = sorted((r["rule_id"], r["pos"] + 1, r["sx"], r["sy"]) for r in shape_rule_alerts(events).collect())
    assert got == [(1, 8, 9, 24), (2, 6, 7, 11), (2, 9, 13, 16), (3, 1, 4, 3), (3, 9, 10, 8)]


def test_envelopes_odd_bodies(spark):
    # made-up broken files for the test
    bodies = ['{"data": []}', '{"data": [', '{"data": {"shape": "circle"}}',
              '{"data": [{"shape": "Circle", "border": " red", "x": "4", "y": null, "extra": 1}, 5, '
              '{"shape": 3, "x": 1.5}]}']
    files = _files(spark, bodies)
    rows = sorted(tuple(r) for r in load_shape_envelopes(files).drop("event_ms").collect())
    assert rows == [(3, 0, "Circle", " red", 4, None, None), (3, 2, None, None, None, None, None)]
    bad = sorted((r["batch_id"], r["reason"]) for r in unreadable_envelopes(files).collect())
    assert bad == [(1, "unparseable"), (2, "no_data_array")]


def test_any_batch_number_can_be_framed(spark):
    body = json.dumps({"data": [dict(shape="circle", border="red", x=9, y=1, color="blue")]})
    files = _files(spark, [body]).selectExpr("9000000000000000000 + batch_id AS batch_id", "published_at", "source", "body")
    assert [(r.rule_id, r.batch_id, r.sx) for r in shape_rule_alerts(load_shape_envelopes(files)).collect()] == [(1, 9 * 10**18, 9)]
