"""Rule alerts on hand-built uplinks: frames, scope, Boolean keys, versions, messages."""

import datetime as dt

from tests.builders import ms, rules, uplinks
from vigil.operators import rule_engine
from vigil.operators.rules import RuleBook

UTC = dt.timezone.utc
T0 = 1_709_251_200_000  # 2024-03-01T00:00:00Z


def _alerts(spark, data_root, events, rule_rows):
    up = uplinks(spark, data_root, events)
    book = RuleBook.load(rules(spark, data_root, rule_rows), up)
    return book, rule_engine.evaluate_condition_rules(up, book)


def test_time_frame_inclusive_both_ends_and_peers(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0), dict(ingest_id=2, devEUI="a", received_at=T0 + 1000),
          dict(ingest_id=3, devEUI="a", received_at=T0 + 1001), dict(ingest_id=4, devEUI="a", received_at=T0 + 1001),
          # a replayed copy of event 1 (made up for the test) must count once
          dict(ingest_id=1, devEUI="a", received_at=T0)]
    _, cand = _alerts(spark, data_root, ev, [dict(rule_id="r", window_ms=1000, measures={"n": "count(*)"},
                                                  condition="n >= 1", detail="n=@ n @")])
    got = {r["ingest_id"]: (r["frame_size"], r["detail"]) for r in cand.collect()}
    assert got == {1: (1, "n=1"), 2: (2, "n=2"), 3: (3, "n=3"), 4: (3, "n=3")}


def test_count_frame_breaks_ties_by_id(spark, data_root):
    ev = [dict(ingest_id=10, devEUI="a", received_at=T0), dict(ingest_id=11, devEUI="a", received_at=T0)]
    _, cand = _alerts(spark, data_root, ev, [dict(rule_id="r", event_count=5, measures={"n": "count(*)"},
                                                  condition="n > 0")])
    assert {r["ingest_id"]: r["frame_size"] for r in cand.collect()} == {10: 1, 11: 2}


def test_scope_is_applied_before_framing(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", applicationID="app", received_at=T0),
          dict(ingest_id=2, devEUI="b", applicationID="app", received_at=T0 + 10)]
    rows = [dict(rule_id="ra", key_exprs=["applicationID"], devices=["a"], window_ms=60000,
                 measures={"n": "count(*)"}, condition="n >= 1"),
            dict(rule_id="rb", key_exprs=["applicationID"], devices=["b"], window_ms=60000,
                 measures={"n": "count(*)"}, condition="n >= 1")]
    _, cand = _alerts(spark, data_root, ev, rows)
    got = sorted((r["rule_id"], r["ingest_id"], r["frame_size"]) for r in cand.collect())
    assert got == [("ra", 1, 1), ("rb", 2, 1)]


def test_boolean_keys_filter_but_text_false_does_not(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="false-alarm", deviceName="false", received_at=T0),
          dict(ingest_id=2, devEUI="b", fPort=2, received_at=T0 + 5),
          dict(ingest_id=3, devEUI="c", fPort=None, received_at=T0 + 6)]
    rows = [dict(rule_id="txt", key_exprs=["devEUI"], condition="true"),
            dict(rule_id="pred", key_exprs=["fPort = 2"], window_ms=1000, measures={"n": "count(*)"},
                 condition="n >= 1")]
    _, cand = _alerts(spark, data_root, ev, rows)
    got = sorted((r["rule_id"], r["ingest_id"], r["label"]) for r in cand.where("cond").collect())
    assert got == [("pred", 2, "{fPort = 2=true}"), ("txt", 1, "{devEUI=false-alarm}"),
                   ("txt", 2, "{devEUI=b}"), ("txt", 3, "{devEUI=c}")]


def test_version_applies_from_valid_from_and_frames_see_older_events(spark, data_root):
    t1 = dt.datetime.fromtimestamp((T0 + 1000) / 1000, UTC)
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0), dict(ingest_id=2, devEUI="a", received_at=T0 + 1000)]
    rows = [dict(rule_id="r", version=1, valid_from=dt.datetime(2024, 1, 1, tzinfo=UTC), window_ms=5000,
                 measures={"n": "count(*)"}, condition="n >= 1"),
            dict(rule_id="r", version=2, valid_from=t1, window_ms=5000, measures={"n": "count(*)"},
                 condition="n >= 2")]
    _, cand = _alerts(spark, data_root, ev, rows)
    got = sorted((r["version"], r["ingest_id"], r["cond"]) for r in cand.collect())
    assert got == [(1, 1, True), (2, 2, True)]


def test_validation_reasons_and_other_rules_keep_running(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0, object={"temperature": "50"})]
    rows = [dict(rule_id="ok", condition="try_cast(object['temperature'] AS DOUBLE) > 40", detail="hot @ devEUI @"),
            dict(rule_id="kind", kind="Condition", condition="true"),
            dict(rule_id="frame", window_ms=-5, condition="true"),
            dict(rule_id="count0", event_count=0, condition="true"),
            dict(rule_id="timeout", kind="unreachable", condition="true"),
            # deliberately broken rule texts, made up for the test
            dict(rule_id="expr", condition="try_cast(object['x'] AS DOUBLE) >"),
            dict(rule_id="col", condition="no_such_column > 3"),
            dict(rule_id="measure", measures={"s": "sum(fCnt"}, condition="s > 0"),
            dict(rule_id="notagg", measures={"s": "fCnt"}, condition="s > 0"),
            dict(rule_id="detail", condition="true", detail="@ devEUI @ @ s @")]
    book, cand = _alerts(spark, data_root, ev, rows)
    reasons = {r["rule_id"]: r["reason"] for r in book.rejected_frame(spark).collect()}
    assert reasons == {"kind": "kind", "frame": "frame", "count0": "frame", "timeout": "timeout",
                       "expr": "expression", "col": "expression", "measure": "expression",
                       "notagg": "expression", "detail": "detail"}
    fired = [(r["rule_id"], r["detail"]) for r in cand.where("cond").collect()]
    assert fired == [("ok", "hot a")]


def test_placeholders_render_numbers_and_null(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0, object={"t": "2.5"})]
    rows = [dict(rule_id="r", measures={"s": "sum(try_cast(object['t'] AS DOUBLE))"}, condition="s > 1",
                 detail="s=@ s @ dev=@devEUI@ none=@ deviceName @ @")]
    _, cand = _alerts(spark, data_root, ev, rows)
    assert [r["detail"] for r in cand.collect()] == ["s=2.5 dev=a none=null @"]


def test_inactivity_gaps_strictly_greater(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0), dict(ingest_id=2, devEUI="a", received_at=T0 + ms(60)),
          dict(ingest_id=3, devEUI="a", received_at=T0 + ms(121))]
    up = uplinks(spark, data_root, ev)
    book = RuleBook.load(rules(spark, data_root, [dict(rule_id="u", kind="unreachable", timeout_ms=60000,
                                                       condition="true", detail="silent @ devEUI @")]), up)
    got = sorted((r["ingest_id"], r["alert_ms"] - T0) for r in
                 rule_engine.inactivity_alerts(up, book, as_of_ms=T0 + ms(200)).collect())
    assert got == [(2, 120000), (3, 181000)]


def test_a_measure_that_takes_no_frame_stops_only_its_own_rule(spark, data_root):
    ev = [dict(ingest_id=i, devEUI="a", fPort=i, fCnt=2 * i, received_at=T0 + i) for i in range(1, 4)]
    rule = lambda name, measure: dict(rule_id=name, window_ms=1000, measures={"m": measure}, condition="m IS NOT NULL")
    book, cand = _alerts(spark, data_root, ev, [
        rule("count", "count(*)"), rule("slope", "regr_slope(fCnt, fPort)"), rule("histogram", "histogram_numeric(fPort, 3)")])
    assert {r.rule_id for r in book.rows if not r.valid} == {"histogram"}
    assert {(r["rule_id"], r["ingest_id"]) for r in cand.where("cond").collect()} == {("count", 1), ("count", 2), ("count", 3), ("slope", 2), ("slope", 3)}


def test_rules_are_worked_out_once_for_each_event(spark, data_root):
    """No rule stands in a generator, which isn't compiled, or in a filter that Spark infers from one."""
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0), dict(ingest_id=2, devEUI="a", received_at=T0 + 10)]
    _, cand = _alerts(spark, data_root, ev, [
        dict(rule_id="many", window_ms=1000, measures={"n": "count(*)"}, condition="n > 1", detail="@ n @"), dict(rule_id="alone", condition="devEUI = 'a'")])
    plan = cand._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert not [line for line in plan if line.lstrip(" :+-").startswith(("Generate", "Filter")) and "named_struct" in line]
    assert sorted((r.rule_id, r.ingest_id, r.frame_size, r.cond) for r in cand.collect()) == [
        ("alone", 1, 1, True), ("alone", 2, 1, True), ("many", 1, 1, False), ("many", 2, 2, True)]


def test_copies_count_once_for_rules_without_measures(spark, data_root):
    ev = [dict(ingest_id=1, devEUI="a", received_at=T0)] * 3  # copies made up for the test
    _, cand = _alerts(spark, data_root, ev, [dict(rule_id="r", condition="devEUI = 'a'", detail="@ devEUI @")])
    assert [(r.ingest_id, r.frame_size, r.detail) for r in cand.collect()] == [(1, 1, "a")]


def test_frames_hold_only_what_rules_read_of_their_events(spark, data_root):
    up = uplinks(spark, data_root, [dict(devEUI="a", received_at=T0 + i, object={"humidity": str(i)}) for i in range(1, 6)])
    book = RuleBook.load(rules(spark, data_root, [dict(rule_id="r", condition="s > fPort OR s > 5", event_count=3, detail="@ s @",
                                                       measures={"s": "sum(CAST(object['humidity'] AS INT))"})]), up)
    held = []
    found = rule_engine.rule_alerts(up, book, held=held)
    assert sorted((r.ingest_id, r.frame_size, r.detail) for r in found.collect()) == [(2, 3, "6"), (3, 3, "9"), (4, 3, "12")]
    assert held and not {"object", "rxInfo", "data"} & {name for rows in held for name in rows.columns}
