"""Jobs over the versioned rule log and the uplink landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.expressions import key_label_sql, sql_string
from vigil.operators import bundles as bundle_ops
from vigil.operators import frames as frame_ops
from vigil.operators import points, result_points
from vigil.operators import rule_engine, rule_history, rules as rule_ops
from vigil.operators.rules import RuleBook
from vigil.plans import metric_jobs
from vigil.sources.tables import once_per, read_table
from vigil.sources.whole_writes import stored


def _inputs(spark: SparkSession, root: str):
    uplinks = read_table(spark, root, "uplinks")
    rules = read_table(spark, root, "rule_versions")
    return uplinks, rules, RuleBook.load(rules, uplinks)


def rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: every uplink against every rule version in force that wants it; alert rows."""
    uplinks, _, book = _inputs(spark, root)
    return rule_engine.rule_alerts(uplinks, book)


def render_alert_detail(spark: SparkSession, root: str) -> DataFrame:
    """The rendered message of every rule alert."""
    return rule_alerts(spark, root).select("rule_id", "version", "ingest_id", "detail")


def compound_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Three-valued tally of each valid condition rule version over the events it applies to."""
    uplinks, _, book = _inputs(spark, root)
    return rule_engine.condition_tally(uplinks, book)


def inactivity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than an unreachable rule's timeout, as of the greatest event time."""
    uplinks, _, book = _inputs(spark, root)
    return rule_engine.inactivity_alerts(uplinks, book)


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule versions that cannot run, with the first reason that applies."""
    _, _, book = _inputs(spark, root)
    return book.rejected_frame(spark)


def route_rules_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Each rule version routed to condition, unreachable or ignored."""
    return rule_ops.route_rules(read_table(spark, root, "rule_versions"))


def latest_rules(spark: SparkSession, root: str) -> DataFrame:
    """The current rule set: last version per rule id."""
    return rule_ops.latest_rules(read_table(spark, root, "rule_versions"))


def rule_version_asof(spark: SparkSession, root: str) -> DataFrame:
    """The version of each rule in force at every uplink's event time."""
    uplinks = once_per(read_table(spark, root, "uplinks"), "ingest_id")
    return rule_ops.rule_version_asof(uplinks, read_table(spark, root, "rule_versions"))


def dynamic_rule_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Condition alerts and inactivity alerts of the rule log, unioned."""
    uplinks, _, book = _inputs(spark, root)
    cond = rule_engine.rule_alerts(uplinks, book).select(
        F.lit("condition").alias("kind"), "rule_id", "version", "key", "alert_ms", "ingest_id", "detail")
    idle = rule_engine.inactivity_alerts(uplinks, book).select(
        F.lit("unreachable").alias("kind"), "rule_id", "version", "key", "alert_ms", "ingest_id", "detail")
    return cond.unionByName(idle)


def _events_once(spark: SparkSession, root: str) -> DataFrame:
    return once_per(read_table(spark, root, "uplinks"), "ingest_id")


def device_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per rule version whose device expression resolves: uplinks inside its device scope."""
    uplinks, _, book = _inputs(spark, root)
    rows = [r for r in book.rows if r.device_ok]
    if not rows:
        return spark.createDataFrame([], "rule_id STRING, version BIGINT, in_scope BIGINT")
    entries = [f"named_struct('rule_id', {sql_string(r.rule_id)}, 'version', CAST({r.version} AS BIGINT), "
               f"'from_ms', CAST({r.from_ms} AS BIGINT), 'in_scope', count_if({r.in_scope_sql()}))" for r in rows]
    counts = once_per(uplinks, "ingest_id").selectExpr(f"inline(array({', '.join(entries)}))")
    return (counts.groupBy("rule_id", "version").agg(F.max(F.struct("from_ms", "in_scope")).alias("last"))
            .select("rule_id", "version", "last.in_scope"))


def grouping_key_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per key definition used by valid condition rules: events per key label."""
    uplinks, _, book = _inputs(spark, root)
    defs = sorted({tuple(r.key_exprs) for r in book.valid("condition")})
    entries = [f"named_struct('key_def', {sql_string(';'.join(d))}, 'label', {key_label_sql(list(d))})" for d in defs]
    return (once_per(uplinks, "ingest_id").selectExpr(f"explode(array({', '.join(entries)})) AS k")
            .groupBy("k.key_def", "k.label").agg(F.count(F.lit(1)).alias("events")))


def predicate_key_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per valid rule version with Boolean keys: events kept and dropped by those keys."""
    uplinks, _, book = _inputs(spark, root)
    chosen: dict = {}
    for r in sorted(book.rows, key=lambda r: (r.from_ms, r.row_key)):
        if r.valid and r.bool_keys:
            chosen[(r.rule_id, r.version)] = r
    rows = [chosen[k] for k in sorted(chosen)]
    entries = [f"named_struct('rule_id', {sql_string(r.rule_id)}, 'version', CAST({r.version} AS BIGINT), "
               f"'kept', count_if({r.keys_pass_sql()}), 'dropped', count_if(NOT coalesce({r.keys_pass_sql()}, false)))" for r in rows]
    if not entries:
        return spark.createDataFrame([], "rule_id STRING, version BIGINT, kept BIGINT, dropped BIGINT")
    return once_per(uplinks, "ingest_id").selectExpr(f"inline(array({', '.join(entries)}))")


def rule_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Per uplink: one copy per distinct key definition among the rules that want it."""
    uplinks = _events_once(spark, root)
    book = RuleBook.load(read_table(spark, root, "rule_versions"), read_table(spark, root, "uplinks"))
    by_def: dict = {}
    for r in book.valid("condition"):
        by_def.setdefault(tuple(r.key_exprs), []).append(r)
    entries = []
    for d, rows in sorted(by_def.items()):
        ids = ", ".join(f"CASE WHEN {r.in_force_sql()} AND {r.wants_sql()} THEN {sql_string(r.rule_id)} END"
                        for r in rows)
        entries.append(f"named_struct('key_def', {sql_string(';'.join(d))}, 'label', {key_label_sql(list(d))}, "
                       f"'rule_ids', array_sort(array_distinct(filter(array({ids}), x -> x IS NOT NULL))))")
    return (uplinks.selectExpr("ingest_id", f"explode(array({', '.join(entries)})) AS k")
            .where(F.size("k.rule_ids") > 0).select("ingest_id", "k.key_def", "k.label", "k.rule_ids"))


def alerts_per_rule_window(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume per rule per hour, with distinct key labels and versions that fired."""
    alerts = rule_alerts(spark, root)
    return (alerts.groupBy("rule_id", F.window(F.timestamp_millis("alert_ms"), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("key").alias("keys"),
                 F.count_distinct("version").alias("versions"))
            .select("rule_id", F.col("w.end").alias("window_end"), "alerts", "keys", "versions"))


def top_alerting_key_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The key label with the most rule alerts in each hour (ties: smallest label)."""
    alerts = rule_alerts(spark, root)
    counts = (alerts.groupBy(F.window(F.timestamp_millis("alert_ms"), "1 hour").alias("w"), "key")
              .agg(F.count(F.lit(1)).alias("alerts")))
    best = F.min_by(F.struct("key", "alerts"), F.struct(-F.col("alerts"), F.col("key")))
    return counts.groupBy("w").agg(best.alias("b")).select(F.col("w.end").alias("window_end"), "b.key", "b.alerts")


def alerts_to_points(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts shaped as tagged 'alarm' points."""
    return points.alerts_to_points(rule_alerts(spark, root))


def horizon_for_rules(book: RuleBook) -> tuple:
    """(max_window_ms, max_event_count) over the current valid condition rules."""
    latest: dict = {}
    for r in sorted(book.rows, key=lambda r: (r.version, r.from_ms, r.row_key)):
        latest[r.rule_id] = r
    current = [r for r in latest.values() if r.valid and r.route == "condition"]
    windows = [r.window_ms for r in current if r.window_ms is not None]
    counts = [r.event_count for r in current if r.window_ms is None and r.event_count is not None]
    return (max(windows) if windows else None, max(counts) if counts else None)


def retention_horizon(spark: SparkSession, root: str) -> DataFrame:
    """History needed by frames: overall for the rule log, per device for the latest bundles."""
    _, _, book = _inputs(spark, root)
    w, k = horizon_for_rules(book)
    rules_row = spark.createDataFrame([("rules", w, k)], "scope STRING, max_window_ms BIGINT, max_event_count INT")
    bundles = read_table(spark, root, "rule_bundles")
    latest = bundle_ops.latest_device_bundles(bundles).select("device", "bundle_id")
    alerts = bundle_ops.bundle_alerts(bundles).select("bundle_id", "window_ms", "event_count")
    has_window = F.col("window_ms") >= 0
    per_device = (latest.join(alerts, "bundle_id", "left").groupBy("device").agg(
        F.max(F.when(has_window, F.col("window_ms"))).alias("max_window_ms"),
        F.max(F.when(~F.coalesce(has_window, F.lit(False)) & (F.col("event_count") >= 1),
                     F.col("event_count"))).alias("max_event_count"))
        .select(F.col("device").alias("scope"), "max_window_ms", "max_event_count"))
    return rules_row.unionByName(per_device)


def trim_history(spark: SparkSession, root: str, cut_ms: int | None = None) -> DataFrame:
    """History retained per device at the cut: the widest time frame plus the largest count frame."""
    uplinks, _, book = _inputs(spark, root)
    events = once_per(uplinks, "ingest_id")
    w, k = horizon_for_rules(book)
    if cut_ms is None:
        cut_ms = uplinks.agg(F.max("received_at")).first()[0]
    kept = frame_ops.retained_history(events.select("ingest_id", "received_at", "devEUI"), cut_ms,
                                      w or 0, k or 0)
    return kept.groupBy("devEUI").agg(F.count(F.lit(1)).alias("retained"), F.min("received_at").alias("oldest_ms"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of rule alerts: when each began, last fired and ended."""
    uplinks, _, book = _inputs(spark, root)
    return rule_history.alert_episodes(rule_history.tested_events(uplinks, book))


def rule_change_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that the last change of each rule adds and removes, over all uplinks."""
    uplinks, _, book = _inputs(spark, root)
    return rule_history.backtest_changes(uplinks, book)


def late_alert_repair_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rule alerts that late uplinks add, withdraw or put in another frame; `store` is a point store to correct."""
    uplinks, _, book = _inputs(spark, root)
    found = stored(rule_history.late_differences(uplinks, metric_jobs.late_uplinks(spark, root), book), "repairs")
    if store is not None:
        result_points.correct_alarms(found, store)
    return found


# Reference SQL (DuckDB): routing of distinct rule versions (last row in force per version).
ROUTE_RULES_BY_KIND_SQL = """
SELECT rule_id, version,
       arg_max(CASE kind WHEN 'condition' THEN 'condition' WHEN 'unreachable' THEN 'unreachable'
               ELSE 'ignored' END, valid_from) AS route
FROM rule_versions GROUP BY rule_id, version
"""
