"""Evaluating condition and inactivity rules over events.

Plan for condition rules (one scan for any number of rules):

1. Rules are grouped into *populations*: rules sharing key expressions, device scope and length of
   time frame see the same frame members, so they share partitions.
2. Each event is fanned out, in one projection, to the populations whose scope it is in and
   whose Boolean keys it passes, with that population's key label.
3. Rows are partitioned by (population, label, part).  `part` splits keys so that one hot key
   does not become one task: single-event populations use the event id (they are not framed at all
   when their rules have no measures), time-frame populations
   blocks as long as the frame (`vigil.operators.time_frames`), and populations with last-N frames
   time buckets, each with the few events before it.
4. Replayed copies are dropped inside the partition (they are adjacent in time order).
5. Measures that rules share are computed once.
6. Each rule's condition and message are evaluated with its measure names bound to those
   columns; only rows whose rule version is in force at the event's time are emitted.

The per-rule expressions are generated as SQL text from the rule's own Spark SQL and quoted
literals, so a rule table of any size costs one parse per stage rather than one remote call
per column operation.  Event values are never written into SQL text.
"""

from __future__ import annotations

from collections import OrderedDict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.expressions import (bind_names, identifiers, quote_ident, render_template_sql,
                                         split_placeholders, sql_string)
from vigil.operators.frames import split_by_bucket
from vigil.operators.rules import RuleBook, RuleRow
from vigil.operators.sequence import DEFAULT_BUCKET_MS, with_next_time
from vigil.operators.time_frames import TimeFrames, block_sql
from vigil.session import compile_in_pieces

T = "received_at"
ID = "ingest_id"
# Rows are compared by the first of these alone where that is enough, so the one with most values comes first.
GROUP = ["__part", "__pop", "__label"]
PARTITION = f"PARTITION BY {', '.join(GROUP)}"
ID_GROUPS = 4096  # groups of event ids in which copies are looked for


class Population:
    """Rules whose frames hold the same events: same key expressions, same length of time frame and,
    unless the key contains the device expression (then a frame never mixes devices), the same scope."""

    def __init__(self, index: int, rows: list[RuleRow], mixed: bool = False):
        self.index = index
        self.rows = rows
        self.sample = rows[0]
        # A mixed population gathers single-event rules of any key and scope: the frame is the
        # event itself, so each rule's key label is computed when the rule is evaluated.
        self.mixed = mixed

    def label_sql(self) -> str:
        return "''" if self.mixed else self.sample.label_sql()

    @property
    def wants_sql(self) -> str:
        """An event belongs to the population when some rule of it wants the event, or can have it in a frame."""
        spans: dict[str, set] = {}
        for r in self.rows:
            spans.setdefault(r.wants_sql(), set()).add((r.from_ms - self.window, r.to_ms) if not self.needs_key_order else None)
        tests = []
        for wants, times in sorted(spans.items()):
            when = " OR ".join(f"({T} >= {first} AND {T} < {end})" for first, end in joined_spans(times)) if None not in times else "true"
            tests.append(f"(({when}) AND {wants})")
        return "(" + " OR ".join(tests) + ")"

    @property
    def unmeasured(self) -> bool:
        """Its rules look at the event alone and have no measures."""
        return self.mixed and not self.sample.measures

    @property
    def needs_key_order(self) -> bool:
        return self.max_count > 1

    @property
    def window(self) -> int:
        """The length of its time frames (0 when it has none)."""
        return self.sample.frame[1] if self.sample.frame[0] == "range" else 0

    @property
    def max_count(self) -> int:
        """The largest last-N frame of the population (1 when it has none)."""
        return max([r.frame[1] for r in self.rows if r.frame[0] == "rows"] or [1])


def joined_spans(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of time, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def populations(rows: list[RuleRow]) -> list[Population]:
    groups: "OrderedDict[tuple, list[RuleRow]]" = OrderedDict()
    single: dict[bool, list[RuleRow]] = {}
    for r in sorted(rows, key=lambda r: (r.rule_id, r.version, r.from_ms, r.row_key)):
        if r.frame == ("rows", 1):
            single.setdefault(bool(r.measures), []).append(r)
            continue
        device_keyed = r.device_expr is not None and r.device_expr in r.key_exprs and r.device_ok
        scope = (None, None) if device_keyed or r.scope is None else (r.device_expr, r.scope)
        groups.setdefault((tuple(r.key_exprs), tuple(r.bool_keys), *scope, r.window_ms), []).append(r)
    out = [Population(i, g) for i, g in enumerate(groups.values())]
    for _, group in sorted(single.items()):
        out.append(Population(len(out), group, mixed=True))
    return out


def frame_sql(frame: tuple[str, int]) -> str:
    """The OVER clause of a last-N frame that ends at the current event."""
    return f"OVER ({PARTITION} ORDER BY {T}, {ID} ROWS BETWEEN {frame[1] - 1} PRECEDING AND CURRENT ROW)"


def _exploded(rows: DataFrame, columns: list[str], array: str, name: str) -> DataFrame:
    """A row for each element of `array` that is not null.

    The array is worked out once for each row, by compiled code: Spark walks the tree of an expression inside
    `explode`, and tests the arrays that `explode` (not `explode_outer`) gets in a filter of its own before.
    """
    return (rows.selectExpr(*columns, f"{array} AS __elements").selectExpr("* EXCEPT (__elements)", f"explode_outer(__elements) AS {name}")
            .where(f"{name} IS NOT NULL"))


def fan_out_populations(events: DataFrame, pops: list[Population], bucket_ms: int) -> DataFrame:
    """One row per (event, population wanting it, part); copies of events are kept here."""
    entries = []
    for p in pops:
        if p.mixed:
            parts, home = f"array({ID})", ID
        elif p.needs_key_order:
            home = f"CAST(floor({T} / {bucket_ms}) AS BIGINT)"
            parts = f"array({home})"
        else:
            home = block_sql(T, p.window)
            parts = f"array({home}, {home} + 1)"
        entries.append(f"CASE WHEN {p.wants_sql} THEN named_struct('pop', {p.index}, "
                       f"'label', {p.label_sql()}, 'parts', {parts}, 'home', {home}) END")
    fanned = _exploded(events, ["*"], f"array({', '.join(entries)})", "__fan")
    return fanned.selectExpr("*", "explode(__fan.parts) AS __part").selectExpr(
        "* EXCEPT (__fan)", "__fan.pop AS __pop", "__fan.label AS __label", "__part = __fan.home AS __home")


def _without_copies(rows: DataFrame) -> DataFrame:
    """Equal ingest_id means equal row, so copies sit side by side."""
    return (rows.selectExpr("*", f"lag({ID}) OVER ({PARTITION} ORDER BY {T}, {ID}) AS __prev_id")
            .where(f"__prev_id IS NULL OR __prev_id != {ID}").drop("__prev_id"))


def _columns_in(events: DataFrame, texts: list[str]) -> list[str]:
    """The columns of `events` that SQL texts can refer to, with the event's id and time."""
    names = {name.lower() for name in {T, ID}.union(*map(identifiers, texts))}
    return [c for c in events.columns if c.lower() in names]


def _texts_after_framing(pops: list[Population]) -> list[str]:
    """What is evaluated on an event once its measures are known."""
    return [t for p in pops for r in p.rows for t in (
        r.condition or "", r.device_expr or "", *(r.key_exprs if p.mixed else []),
        *[t for is_expr, t in split_placeholders(r.detail or "") if is_expr])]


def evaluate_condition_rules(events: DataFrame, book: RuleBook,
                             bucket_ms: int = DEFAULT_BUCKET_MS,
                             with_detail: bool = True, held: list | None = None, with_members: bool = False,
                             fired_only: bool = False, with_label: bool = True) -> DataFrame:
    """Per (rule version in force, event wanting it): the condition's value and the frame size; with `fired_only`, only where it is true.

    Columns: rule_id, version, ingest_id, received_at, label, key_def, cond (Boolean, may be
    null), frame_size, detail (only where cond is true) and, with `with_members`, members: a
    number that tells sets of events in the frame apart.

    When last-N rules exist, what these need of the events is persisted (memory, spilling to disk); the
    persisted frames are appended to `held` so that a caller can release them when done.  Rules over time
    frames, last-N rules and rules without measures each read the columns of `events` that they use.
    """
    rows = book.valid("condition")
    schema = ("rule_id STRING, version BIGINT, ingest_id BIGINT, received_at BIGINT, label STRING, "
              "key_def STRING, cond BOOLEAN, frame_size BIGINT, detail STRING" + (", members DECIMAL(38,0)" if with_members else ""))
    if not rows:
        return events.sparkSession.createDataFrame([], schema)
    compile_in_pieces(events.sparkSession)
    pops = populations(rows)
    counted = [p for p in pops if p.needs_key_order]
    timed = [p for p in pops if not p.needs_key_order and not p.unmeasured]
    plain = [p for p in pops if p.unmeasured]
    measured = [measure(events, chosen, bucket_ms, held, with_members)
                for measure, chosen in ((_timed_measures, timed), (_counted_measures, counted), (_plain_events, plain)) if chosen]
    results = [_rule_results(*found, with_detail, with_members, fired_only, with_label) for found in measured]
    return reduce(DataFrame.unionByName, results)


MEMBERS = f"sum(CAST(xxhash64({ID}) AS DECIMAL(20,0)))"


def _users(pops: list[Population], with_members: bool) -> dict[tuple, set[int]]:
    """The populations that use each (measure text, frame); frame sizes are measures as well."""
    users: dict[tuple, set[int]] = {}
    for p in pops:
        for r in p.rows:
            for text in [*r.measures.values(), "count(1)", *[MEMBERS] * with_members]:
                users.setdefault((text, r.frame), set()).add(p.index)
    return users


def _timed_measures(events: DataFrame, pops: list[Population], bucket_ms: int, held: list | None, with_members: bool):
    """Events of rules over time frames or single events with their measures: the rows, `pops`, and the column of each (text, frame)."""
    frames = TimeFrames(events, "__pop", GROUP, T, ID)
    values = {use: frames.measure(use[0], use[1][1] if use[1][0] == "range" else 0, groups)
              for use, groups in _users(pops, with_members).items()}
    names = {value: f"__slot{i}" for i, value in enumerate(dict.fromkeys(values.values()))}
    reach = " ".join(f"WHEN {p.index} THEN {p.window}" for p in pops)
    later = _columns_in(events, _texts_after_framing(pops))
    if frames.walks:
        columns = [quote_ident(c) for c in events.columns]
    else:
        # In the block after its own an event counts by its arguments only.
        columns = [T, ID, *[f"CASE WHEN __home THEN {quote_ident(c)} END AS {quote_ident(c)}" for c in later if c not in (T, ID)]]
    fanned = fan_out_populations(events, pops, bucket_ms).selectExpr(
        *columns, "__pop", "__label", "__part", "__home", f"CASE WHEN __home THEN {T} - CASE __pop {reach} END ELSE {T} END AS __back", *frames.arguments())
    dealt = split_by_bucket(fanned, ["__pop", "__label"], None, T, ID)
    found = frames.with_parts(_without_copies(dealt)).selectExpr("*", *[f"{value} AS {name}" for value, name in names.items()]).where("__home")
    return found, pops, {use: names[value] for use, value in values.items()}


def _counted_measures(events: DataFrame, pops: list[Population], bucket_ms: int, held: list | None, with_members: bool):
    """As `_timed_measures`, for last-N frames."""
    n1 = "CASE __pop " + " ".join(f"WHEN {p.index} THEN {p.max_count - 1}" for p in pops) + " END"
    frames = TimeFrames(events, "__pop", GROUP, T, ID)
    measures = {use: frames.over(use[0], frame_sql(use[1]), groups) for use, groups in _users(pops, with_members).items()}
    columns = events.columns if frames.walks else _columns_in(events, _texts_after_framing(pops))
    fanned = fan_out_populations(events, pops, bucket_ms).selectExpr(
        *map(quote_ident, columns), "__pop", "__label", "__part", "__home", *frames.arguments())
    dealt = split_by_bucket(fanned, ["__pop", "__label"], n1, T, ID, held=held)
    slots = {use: f"__slot{i}" for i, use in enumerate(measures)}
    found = _without_copies(dealt).selectExpr("*", *[f"{measures[use]} AS {name}" for use, name in slots.items()])
    return found.where("__home"), pops, slots


def _plain_events(events: DataFrame, pops: list[Population], bucket_ms: int, held: list | None, with_members: bool):
    """As `_timed_measures`, for rules without measures that look at the event alone: only copies are left out."""
    wanted = events.where(f"{ID} IS NOT NULL AND {pops[0].wants_sql}")
    once = wanted.selectExpr("*", f"lag({ID}) OVER (PARTITION BY pmod(xxhash64({ID}), {ID_GROUPS}) ORDER BY {ID}, {T}) AS __prev_id")
    found = once.where(f"__prev_id IS NULL OR __prev_id != {ID}").selectExpr("* EXCEPT (__prev_id)", f"{pops[0].index} AS __pop")
    return found, pops, {("count(1)", ("rows", 1)): "1L", (MEMBERS, ("rows", 1)): f"xxhash64({ID})"}


def _rule_results(measured: DataFrame, pops: list[Population], slots: dict[tuple, str], with_detail: bool, with_members: bool,
                  fired_only: bool, with_label: bool) -> DataFrame:
    """Each rule in force on the events of its population."""
    branches = []
    for p in pops:
        results = []
        for r in p.rows:
            bindings = [(n, slots[(r.measures[n], r.frame)]) for n in r.measure_names]
            cond = bind_names(r.condition, bindings)
            detail = render_template_sql(r.detail, bindings) if with_detail else "CAST(NULL AS STRING)"
            label = "CAST(NULL AS STRING)" if not with_label else r.label_sql() if p.mixed else "__label"
            result = (f"named_struct('rule_id', {sql_string(r.rule_id)}, 'version', CAST({r.version} AS BIGINT), "
                      f"'key_def', {sql_string(r.key_def)}, 'label', {label}, 'cond', {'true' if fired_only else cond}, "
                      f"'frame_size', {slots[('count(1)', r.frame)]}, 'detail', {detail if fired_only else f'CASE WHEN {cond} THEN {detail} END'}"
                      + (f", 'members', CAST({slots[(MEMBERS, r.frame)]} AS DECIMAL(38,0)))" if with_members else ")"))
            applies = f"{r.in_force_sql(T)} AND {r.wants_sql() if p.mixed else r.in_scope_sql()}" + (f" AND {cond}" if fired_only else "")
            results.append(f"CASE WHEN {applies} THEN {result} END")
        branches.append(f"WHEN {p.index} THEN array({', '.join(results)})")
    chooser = "CASE __pop " + " ".join(branches) + " END"
    out = _exploded(measured, [ID, T], chooser, "r")
    return out.selectExpr("r.rule_id", "r.version", ID, T, "r.label", "r.key_def", "r.cond",
                          "r.frame_size", "r.detail", *(["r.members"] if with_members else []))


def rule_alerts(events: DataFrame, book: RuleBook, bucket_ms: int = DEFAULT_BUCKET_MS,
                held: list | None = None) -> DataFrame:
    """Every (rule version, event) whose condition holds over the frame, with no suppression."""
    fired = evaluate_condition_rules(events, book, bucket_ms, held=held, fired_only=True)
    return fired.selectExpr(
        "rule_id", "version", ID, f"{T} AS alert_ms", "label AS key", "frame_size", "detail")


def condition_tally(events: DataFrame, book: RuleBook, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per valid condition rule version: how often its condition was true, false and unknown."""
    cand = evaluate_condition_rules(events, book, bucket_ms, with_detail=False, with_label=False)
    return cand.groupBy("rule_id", "version").agg(
        F.count_if(F.col("cond")).alias("n_true"),
        F.count_if(~F.col("cond")).alias("n_false"),
        F.count_if(F.col("cond").isNull()).alias("n_null"))


def inactivity_candidates(events: DataFrame, book: RuleBook, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per unreachable rule id: the events it watches, with label and timeout, and the event's columns named by `keep`.

    Copies of an event are kept; rows without an event id are nobody's.
    """
    rows = book.valid("unreachable")
    entries = []
    for r in rows:
        entries.append(
            f"CASE WHEN {ID} IS NOT NULL AND {r.in_force_sql(T)} AND {r.wants_sql()} THEN named_struct("
            f"'rule_id', {sql_string(r.rule_id)}, 'version', CAST({r.version} AS BIGINT), "
            f"'key', {r.label_sql()}, 'timeout_ms', CAST({r.timeout_ms} AS BIGINT), "
            f"'detail', {render_template_sql(r.detail, [])}) END")
    return (events.selectExpr(ID, T, *keep, f"explode(array({', '.join(entries)})) AS e").where("e IS NOT NULL")
            .selectExpr(ID, T, *keep, "e.*"))


def inactivity_alerts(events: DataFrame, book: RuleBook, as_of_ms: int | Column | None = None,
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One alert per silence longer than an unreachable rule's timeout, at last event + timeout.

    Events are grouped per rule id and key label (whatever version was in force); the next
    event of the group, or `as_of` (default: the greatest event time) when none follows,
    ends the silence.  Alerts fire only when the gap is strictly greater than the timeout.
    """
    schema = "rule_id STRING, version BIGINT, key STRING, ingest_id BIGINT, alert_ms BIGINT, detail STRING"
    if not book.valid("unreachable"):
        return events.sparkSession.createDataFrame([], schema)
    fanned = inactivity_candidates(events, book).dropDuplicates(["rule_id", ID])
    if as_of_ms is None:
        as_of = F.lit(events.agg(F.max(T)).first()[0])
    else:
        as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(as_of_ms)
    nexted = with_next_time(fanned, ["rule_id", "key"], T, ID, "__next", bucket_ms)
    gap_end = F.coalesce(F.col("__next"), as_of)
    return (nexted.where((gap_end - F.col(T)) > F.col("timeout_ms"))
            .select("rule_id", "version", "key", ID, (F.col(T) + F.col("timeout_ms")).alias("alert_ms"), "detail"))
