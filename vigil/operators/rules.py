"""The versioned rule log: de-duplication, routing, validity intervals, validation, latest set.

A rule version is a row of `rule_versions`.  The rule table is small (rules, not events), so
after the Spark side has de-duplicated it and computed validity intervals it is collected once
into a `RuleBook`.  The book analyses every expression against the event schema (plan only, no
data is read) and hands the event jobs literal constants and columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vigil.functions.expressions import (analysed_types, bind_names, frame_aggregates, key_label_sql, quote_ident,
                                         safe_expr, split_placeholders, sql_string_list)
from vigil.operators.sequence import with_carried_max

ROUTES = ("condition", "unreachable")
# Why a rule cannot run, in the order in which it is looked at.
REASONS = ("kind", "frame", "timeout", "expression", "detail")
SINGLE_ROW_FRAME = "OVER (PARTITION BY 1 ORDER BY 1 ROWS BETWEEN CURRENT ROW AND CURRENT ROW)"
NEVER_MS = 2**62
MINUTE_MS = 60_000


def route_column(kind: Column) -> Column:
    """'condition' or 'unreachable' for exactly those kinds; anything else is 'ignored'."""
    return (F.when(kind == "condition", "condition")
            .when(kind == "unreachable", "unreachable")
            .otherwise("ignored"))


def distinct_rule_rows(rules: DataFrame) -> DataFrame:
    """Drop rows published twice verbatim and give every distinct row a stable id `row_key`.

    Rows are compared through their JSON text because `measures` is a map, which Spark
    cannot group by.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in rules.columns]))
    return (rules.withColumn("__text", text)
            .dropDuplicates(["__text"])
            .withColumn("row_key", F.xxhash64("__text"))
            .drop("__text"))


def route_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct (rule_id, version) with its route.

    Differing rows that share a (rule_id, version) keep the route of the row that is in
    force last (greatest valid_from).
    """
    ranked = distinct_rule_rows(rules)
    return (ranked.groupBy("rule_id", "version")
            .agg(F.max_by(route_column(F.col("kind")), F.struct("valid_from", "row_key")).alias("route")))


def with_validity(rules: DataFrame) -> DataFrame:
    """Add from_ms and to_ms: a row is in force for event times in [from_ms, to_ms).

    The version in force at t is the row with the greatest valid_from <= t, ties going to
    the greater version, so a row ends where the next row of its rule id (in that order) starts.
    """
    distinct = distinct_rule_rows(rules).withColumn("from_ms", F.unix_millis("valid_from"))
    order = Window.partitionBy("rule_id").orderBy("from_ms", "version", "row_key")
    return distinct.withColumn("to_ms", F.coalesce(F.lead("from_ms").over(order), F.lit(NEVER_MS)))


def latest_rules(rules: DataFrame) -> DataFrame:
    """Current rule set: per rule id the row with the greatest version (then valid_from)."""
    distinct = distinct_rule_rows(rules)
    best = F.max_by(F.struct(*[F.col(c) for c in distinct.columns]),
                    F.struct("version", "valid_from", "row_key"))
    cols = ["rule_id", "version", "valid_from", "kind", "condition", "window_ms", "event_count", "timeout_ms"]
    return (distinct.groupBy("rule_id").agg(best.alias("r"))
            .select(*[F.col("r." + c).alias(c) for c in cols]))


def versions_by_start(rules: DataFrame) -> DataFrame:
    """For each time `start` at which any rule version takes effect: `versions`, those in force from then until the next such time."""
    spans = with_validity(rules).where("from_ms < to_ms").select("rule_id", "version", "from_ms", "to_ms")
    # One row for each change of a rule.
    starts = spans.select(F.col("from_ms").alias("start")).distinct().select(
        "start", F.row_number().over(Window.orderBy("start")).alias("place"), F.count("*").over(Window.partitionBy()).alias("end"))
    first = starts.select(F.col("start").alias("from_ms"), F.col("place").alias("first"), "end")
    after = starts.select(F.col("start").alias("to_ms"), F.col("place").alias("after"))
    placed = spans.join(first, "from_ms").join(after, "to_ms", "left")
    covered = placed.select("rule_id", "version", F.explode(F.sequence("first", F.coalesce(F.col("after") - 1, F.col("end").cast("int")))).alias("place"))
    return (covered.groupBy("place").agg(F.collect_list(F.struct("rule_id", "version")).alias("versions"))
            .join(starts, "place").select("start", "versions"))


def rule_version_asof(events: DataFrame, rules: DataFrame) -> DataFrame:
    """For every event and rule id, the version in force at the event's time.

    Events and the times at which rules change are put in order together, and the last change is
    carried forward to the events after it; the order is split by time, so no task holds all of it.
    """
    in_force = versions_by_start(rules)
    changes = in_force.select(F.lit(None).cast("long").alias("ingest_id"), F.col("start").alias("received_at"), F.lit(0).alias("turn"), "start")
    timed = events.select("ingest_id", "received_at", F.lit(1).alias("turn"), F.lit(None).cast("long").alias("start"))
    carried = with_carried_max(changes.unionByName(timed), [], "received_at", "turn", "start", "__start", MINUTE_MS).where("turn = 1")
    return (carried.select("ingest_id", F.col("__start").alias("start")).join(in_force, "start")
            .select("ingest_id", F.inline("versions")))


@dataclass
class RuleRow:
    """One distinct rule row, with its analysis results."""

    rule_id: str
    version: int
    row_key: int
    from_ms: int
    to_ms: int
    kind: str | None
    key_exprs: list[str]
    device_expr: str | None
    devices: list[str] | None
    window_ms: int | None
    event_count: int | None
    measures: dict[str, str]
    condition: str | None
    timeout_ms: int | None
    detail: str | None
    reason: str | None = None
    bool_keys: list[str] = field(default_factory=list)
    device_ok: bool = True

    @property
    def route(self) -> str:
        return self.kind if self.kind in ROUTES else "ignored"

    @property
    def valid(self) -> bool:
        return self.reason is None

    @property
    def measure_names(self) -> list[str]:
        return sorted(self.measures)

    @property
    def frame(self) -> tuple[str, int]:
        """('range', W) for a time frame, ('rows', N) for last-N; the event alone is ('rows', 1)."""
        if self.window_ms is not None:
            return ("range", int(self.window_ms))
        if self.event_count is not None:
            return ("rows", int(self.event_count))
        return ("rows", 1)

    @property
    def key_def(self) -> str:
        return ";".join(self.key_exprs)

    @property
    def scope(self) -> tuple[str, ...] | None:
        """The device list, or None when the rule applies to every device."""
        if not self.devices:
            return None
        return tuple(sorted(set(d for d in self.devices if d is not None)))

    def in_force_sql(self, t: str = "received_at") -> str:
        return f"({t} >= {self.from_ms} AND {t} < {self.to_ms})"

    def in_scope_sql(self) -> str:
        """Whether an event lies in the rule's device scope (exact text of device_expr)."""
        scope = self.scope
        if scope is None:
            return "true"
        if not self.device_ok or not scope:
            return "false"
        return f"coalesce(CAST(({self.device_expr}) AS STRING) IN ({sql_string_list(scope)}), false)"

    def keys_pass_sql(self) -> str:
        """Every Boolean key expression is true (false and null drop the event)."""
        return " AND ".join(["true", *[f"coalesce(({k}), false)" for k in self.bool_keys]])

    def label_sql(self) -> str:
        return key_label_sql(self.key_exprs)

    def wants_sql(self) -> str:
        """The event is in scope and passes the Boolean keys."""
        return f"({self.in_scope_sql()} AND {self.keys_pass_sql()})"


class RuleBook:
    """The distinct rule rows of a rule table, analysed against an event schema."""

    def __init__(self, rows: list[RuleRow]):
        self.rows = rows

    @classmethod
    def load(cls, rules: DataFrame, events: DataFrame) -> "RuleBook":
        # The rule table is small: its distinct rows are collected once and the validity
        # intervals (same order as with_validity) are set here rather than by another job.
        collected = distinct_rule_rows(rules).withColumn("from_ms", F.unix_millis("valid_from")).collect()
        collected = sorted(collected, key=lambda r: (r["rule_id"], r["from_ms"], r["version"], r["row_key"]))
        ends = {}
        for a, b in zip(collected, collected[1:] + [None]):
            same = b is not None and b["rule_id"] == a["rule_id"]
            ends[(a["rule_id"], a["row_key"])] = b["from_ms"] if same else NEVER_MS
        rows = []
        for r in collected:
            rows.append(RuleRow(
                rule_id=r["rule_id"], version=r["version"], row_key=r["row_key"],
                from_ms=r["from_ms"], to_ms=ends[(r["rule_id"], r["row_key"])], kind=r["kind"],
                key_exprs=list(r["key_exprs"] or []), device_expr=r["device_expr"],
                devices=list(r["devices"]) if r["devices"] is not None else None,
                window_ms=r["window_ms"], event_count=r["event_count"],
                measures=dict(r["measures"] or {}), condition=r["condition"],
                timeout_ms=r["timeout_ms"], detail=r["detail"]))
        book = cls(rows)
        book._analyse(events)
        return book

    # -- analysis -------------------------------------------------------------------------
    def _analyse(self, events: DataFrame) -> None:
        probe = events.limit(0)

        def typed(df: DataFrame, texts: set, wrap=None, aggregate: bool = False) -> dict:
            cols = {}
            for t in texts:
                c = safe_expr(wrap(t) if wrap else t) if t is not None else None
                if c is not None:
                    cols[t] = c
            types = analysed_types(df, cols, aggregate)
            return {t: types.get(t) for t in texts}

        # Pass 1: key, device and measure expressions over the event schema.
        plain = set()
        for row in self.rows:
            plain.update(row.key_exprs)
            if row.device_expr is not None:
                plain.add(row.device_expr)
        plain_types = typed(probe, plain)
        measure_texts = {m for row in self.rows for m in row.measures.values()}
        as_aggregate = typed(probe, measure_texts, aggregate=True)
        # Beside a plain column, as when it runs: an aggregate that gets no frame does not resolve here.
        beside = quote_ident(probe.columns[0])
        measure_types = typed(probe, {m for m in measure_texts if as_aggregate.get(m) is not None},
                              lambda m: f"named_struct('row', {beside}, 'value', {frame_aggregates(m, SINGLE_ROW_FRAME)}).value")

        # Pass 2: conditions and placeholders, grouped by the measure types they see.
        pending: dict[tuple, set] = {}
        for row in self.rows:
            row.reason = self._structural_reason(row)
            row.device_ok = row.device_expr is not None and plain_types.get(row.device_expr) is not None
            key_types = [plain_types.get(k) for k in row.key_exprs]
            row.bool_keys = [k for k, t in zip(row.key_exprs, key_types) if isinstance(t, BooleanType)]
            if row.reason is None and (any(t is None for t in key_types)
                                       or any(measure_types.get(row.measures[n]) is None
                                              for n in row.measure_names)):
                row.reason = "expression"
            if row.reason is None:
                sig = self._signature(row, measure_types)
                texts = pending.setdefault(sig, set())
                if row.condition is not None:
                    texts.add(row.condition)
                texts.update(t for is_expr, t in split_placeholders(row.detail or "") if is_expr)
        bound_types: dict[tuple, dict] = {}
        for sig, texts in pending.items():
            bound = probe.select("*", *[F.lit(None).cast(t).alias(f"__probe{i}") for i, (_, t) in enumerate(sig)])
            bindings = [(n, f"__probe{i}") for i, (n, _) in enumerate(sig)]
            bound_types[sig] = typed(bound, {bind_names(t, bindings) for t in texts})
            bound_types[sig] = {t: bound_types[sig].get(bind_names(t, bindings)) for t in texts}

        for row in self.rows:
            if row.reason is not None:
                continue
            types = bound_types[self._signature(row, measure_types)]
            ctype = types.get(row.condition) if row.condition is not None else None
            if row.route == "condition" and not isinstance(ctype, BooleanType):
                row.reason = "expression"
            elif (row.route == "unreachable" and row.condition is not None
                  and not isinstance(ctype, BooleanType)):
                row.reason = "expression"
            elif any(is_expr and types.get(t) is None for is_expr, t in split_placeholders(row.detail or "")):
                row.reason = "detail"

    @staticmethod
    def _signature(row: RuleRow, measure_types: dict) -> tuple:
        return tuple((n, measure_types[row.measures[n]]) for n in row.measure_names)

    @staticmethod
    def _structural_reason(row: RuleRow) -> str | None:
        if row.kind not in ROUTES:
            return "kind"
        if (row.window_ms is not None and row.window_ms < 0) or (
                row.window_ms is None and row.event_count is not None and row.event_count < 1):
            return "frame"
        if row.kind == "unreachable" and (row.timeout_ms is None or row.timeout_ms <= 0):
            return "timeout"
        return None

    # -- views ------------------------------------------------------------------------------
    def valid(self, route: str) -> list[RuleRow]:
        return [r for r in self.rows if r.valid and r.route == route]

    def rejected(self) -> list[RuleRow]:
        return [r for r in self.rows if not r.valid]

    def rejected_frame(self, spark) -> DataFrame:
        """Rejected rows as a table: (rule_id, version, reason), one row per (rule_id, version) with the first of its reasons."""
        seen: dict[tuple, str] = {}
        for r in sorted(self.rejected(), key=lambda r: REASONS.index(r.reason)):
            seen.setdefault((r.rule_id, r.version), r.reason)
        data = [(k[0], k[1], v) for k, v in sorted(seen.items())]
        return spark.createDataFrame(data, "rule_id STRING, version BIGINT, reason STRING")

