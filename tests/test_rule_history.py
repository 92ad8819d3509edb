"""Episodes, backtests, repairs after late uplinks and versions in force, on rows made up for the tests."""

import datetime as dt
import random

from tests.builders import UTC, rules, uplinks
from vigil.operators.result_points import correct_alarms
from vigil.operators.points import read_point_store
from vigil.operators.rules import RuleBook, rule_version_asof

T0 = 1_709_251_200_000


def _heat(spark, data_root):
    up = uplinks(spark, data_root, [dict(ingest_id=i, devEUI="d", received_at=T0 + 1000 * i, object={"temperature": str(t)}) for i, t in enumerate((10, 50, 20, 60, 10))])
    total = {"t": "sum(CAST(object['temperature'] AS DOUBLE))"}
    table = rules(spark, data_root, [
        dict(rule_id="sum", condition="t > 75", measures=total, event_count=2, detail="@ t @"),
        dict(rule_id="sum", version=2, valid_from=dt.datetime(2024, 1, 2, tzinfo=UTC), condition="t > 65", measures=total, event_count=2, detail="@ t @"),
        dict(rule_id="once", condition="true")])
    return up, RuleBook.load(table, up)


def test_versions_in_force_equal_a_plain_search(spark, data_root):
    rng = random.Random(9)
    versions = [(f"r{rng.randint(0, 4)}", i, T0 + 1000 * rng.randint(0, 200)) for i in range(40)]
    table = rules(spark, data_root, [dict(rule_id=rule, version=v, valid_from=dt.datetime.fromtimestamp(t / 1000, UTC)) for rule, v, t in versions])
    events = [(i, T0 + 500 * rng.randint(-20, 500)) for i in range(300)]
    want = {(i, rule, max((start, v) for own, v, start in versions if own == rule and start <= t)[1])
            for i, t in events for rule in {own for own, _, start in versions if start <= t}}
    found = rule_version_asof(spark.createDataFrame(events, "ingest_id bigint, received_at bigint"), table)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and {tuple(row) for row in found.collect()} == want
