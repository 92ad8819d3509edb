"""Decoding messages, scoping and labelling uplinks, with answers worked out by hand."""

import datetime as dt
import json

from tests.builders import UTC, rules, uplinks
from vigil.operators.rules import RuleBook
from vigil.plans import frame_jobs, rule_jobs
from vigil.sources import decode
from vigil.sources.publish import publish, rule_messages

T0 = 1_709_251_200_000


def _texts(spark, texts):
    rows = [(i, dt.datetime(2024, 3, 1), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_id bigint, kafka_ts timestamp, value string")


def test_schemaless_events_tell_what_is_wrong(spark):
    found = decode.schemaless_report(_texts(spark, [None, "{", "[1]", "42", '{"a": 1, "a": 2}', '{"devEUI": "d", "x": {"y": 1}}', '{"devEUI": 5}', "{}"]))
    assert [(row.status, row.top_keys, row.dev) for row in found.orderBy("msg_id").collect()] == [
        ("null", None, None), ("unparseable", None, None), ("not_object", None, None), ("not_object", None, None), ("unparseable", None, None),
        ("ok", 2, "d"), ("ok", 1, None), ("ok", 0, None)]


def test_nested_paths_read_numbers_and_quoted_numbers(spark):
    found = decode.reading_paths(_texts(spark, [
        '{"object": {"temperature": "21.5"}, "rxInfo": [{"rssi": -70}, {"rssi": -60}], "txInfo": {"dr": "5"}}',
        '{"object": {"temperature": "21,5"}, "rxInfo": [], "txInfo": {"dr": 2.5}}', '{"object": {"temperature": 7}}']))
    assert [tuple(row)[1:] for row in found.orderBy("msg_id").collect()] == [(21.5, -70, 5), (None, None, None), (7.0, None, None)]


def test_changes_need_a_time(spark):
    found = decode.decode_changes(_texts(spark, [
        '{"timestamp": 1709251200, "bot": true, "server_name": "a.org"}', '{"timestamp": "1709251201", "server_name": 5}', '{"bot": false}', None]))
    assert [(row.good, row.event_ts and row.event_ts.second, row.bot, row.server_name) for row in found.orderBy("msg_id").collect()] == [
        (True, 0, True, "a.org"), (True, 1, None, None), (False, None, None, None), (False, None, None, None)]


def test_rules_published_as_files_leave_out_nulls(spark, data_root, tmp_path):
    table = rules(spark, data_root, [dict(rule_id="r", condition="a > 1", window_ms=3000, devices=[], valid_from=dt.datetime(2024, 1, 1, tzinfo=UTC))])
    publish(rule_messages(table), str(tmp_path / "topic"))
    text, = [row.value for row in spark.read.text(str(tmp_path / "topic")).collect()]
    assert json.loads(text) == {"rule_id": "r", "version": 1, "valid_from": 1_704_067_200_000, "kind": "condition", "key_exprs": ["devEUI"],
                                "device_expr": "devEUI", "devices": [], "window_ms": 3000, "measures": {}, "condition": "a > 1", "detail": "x"}


def _folder(spark, data_root, tmp_path, told, table):
    uplinks(spark, data_root, told).write.parquet(str(tmp_path / "uplinks.parquet"))
    rules(spark, data_root, table).write.parquet(str(tmp_path / "rule_versions.parquet"))
    return str(tmp_path)


def test_scope_labels_boolean_keys_and_fan_out(spark, data_root, tmp_path):
    told = [dict(ingest_id=0, devEUI="a", fPort=1, received_at=T0), dict(ingest_id=0, devEUI="a", fPort=1, received_at=T0),
            dict(ingest_id=1, devEUI="b", fPort=2, received_at=T0), dict(ingest_id=2, devEUI=None, fPort=None, received_at=T0)]
    folder = _folder(spark, data_root, tmp_path, told, [
        dict(rule_id="all", condition="true", key_exprs=[]), dict(rule_id="one", condition="true", devices=["a"], key_exprs=["devEUI", "fPort"]),
        dict(rule_id="port", condition="true", key_exprs=["fPort = 2"]), dict(rule_id="none", condition="true", devices=["A"])])
    rows = lambda found: {tuple(row) for row in found.collect()}
    assert rows(rule_jobs.device_scope_filter(spark, folder)) == {("all", 1, 3), ("one", 1, 1), ("port", 1, 3), ("none", 1, 0)}
    assert rows(rule_jobs.predicate_key_filter(spark, folder)) == {("port", 1, 1, 2)}
    labels = {(row.key_def, row.events) for row in rule_jobs.grouping_key_labels(spark, folder).collect()}
    assert {("", 3), ("devEUI;fPort", 1), ("fPort = 2", 1)} <= labels
    fanned = {(row.ingest_id, row.key_def): row.rule_ids for row in rule_jobs.rule_fan_out(spark, folder).collect()}
    assert fanned == {(0, ""): ["all"], (1, ""): ["all"], (2, ""): ["all"], (0, "devEUI;fPort"): ["one"], (1, "fPort = 2"): ["port"]}


def test_the_first_reason_counts_and_other_rows_still_run(spark, data_root):
    up = uplinks(spark, data_root, [dict(devEUI="a", received_at=T0)])
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=UTC)
    table = rules(spark, data_root, [
        dict(rule_id="r", condition="true", detail="@ nothing @", valid_from=at(1)), dict(rule_id="r", kind="Condition", valid_from=at(2)),
        dict(rule_id="r", condition="true", valid_from=at(3)), dict(rule_id="s", condition="true", window_ms=-1), dict(rule_id="t", kind="unreachable")])
    book = RuleBook.load(table, up)
    assert {tuple(row) for row in book.rejected_frame(spark).collect()} == {("r", 1, "kind"), ("s", 1, "frame"), ("t", 1, "timeout")}
    assert [row.rule_id for row in book.valid("condition")] == ["r"]


def test_first_matching_gateway_and_frame_heads(spark, data_root, tmp_path):
    gateway = lambda name, rssi: dict(gatewayID=name, uplinkID=None, name=None, rssi=rssi, loRaSNR=1.5, location=None)
    told = [dict(ingest_id=0, devEUI="a", received_at=T0, rxInfo=[gateway("y", -9), gateway("x", -1), gateway("x", -2)], object={"speed": " 5 "}),
            dict(ingest_id=1, devEUI="a", received_at=T0, rxInfo=None, object=None), dict(ingest_id=2, received_at=T0, rxInfo=[gateway("X", -3), gateway(None, -4)])]
    folder = _folder(spark, data_root, tmp_path, told, [dict(rule_id="r", condition="true")])
    assert {row.ingest_id: row.speed for row in frame_jobs.frame_head_readings(spark, folder).collect()} == {0: " 5 ", 1: None, 2: None}
    assert [tuple(row) for row in frame_jobs.gateway_lookup(spark, folder, "x").collect()] == [(0, -1, 1.5, None)]
