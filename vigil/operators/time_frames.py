"""Aggregates over trailing time frames at the cost of running ones.

Events are dealt into blocks of time as long as their frame, and each block also holds the events of
the block before it.  A frame that ends in a block is then made of two parts: the block's own events up
to its end, and the events of the block before from its start on.  One running aggregate forwards and
one backwards give both, so the work grows with the number of events and not with how many a frame holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, NumericType

from vigil.functions.expressions import analysed_types, quote_ident, replace_aggregates, safe_expr

RUNNING = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def block_sql(t: str, ms: int) -> str:
    """The block of a time; the frame [t - ms, t] never reaches back beyond the block before it."""
    return f"CAST(floor({t} / {ms + 1}) AS BIGINT)"


class TimeFrames:
    """Measures over time frames of events that are grouped by a number in the column `group`.

    All frames of a group have one length.  First every measure is given to `measure`, which returns
    the SQL of its value; then `arguments` are added to the rows, the rows are dealt by `partition`, and
    `with_parts` adds what the values are put together from.  Rows have `__home` (false in the block after
    their own) and `__back`: the start of the frame of a block's own row, the time of any other.
    Aggregates that cannot be put together from two parts walk their frame event by event; `walks` tells
    that some read the events' own columns.
    """

    def __init__(self, events: DataFrame, group: str, partition: list[str], t: str, tiebreak: str):
        self.probe, self.group, self.t, self.tiebreak = events.limit(0), group, t, tiebreak
        self.partition = ", ".join(map(quote_ident, partition))
        self.types: dict[str, object] = {}
        self.users: dict[str, set[int]] = {}
        self.parts: dict[tuple[str, str], str] = {}
        self.walks = False

    def _type(self, argument: str):
        if argument not in self.types:
            column = safe_expr(argument)
            self.types[argument] = None if column is None else analysed_types(self.probe, {argument: column})[argument]
        return self.types[argument]

    def _part(self, function: str, argument: str, groups: Iterable[int]) -> tuple[str, str]:
        """The names of an aggregate's two parts."""
        self.users.setdefault(argument, set()).update(groups)
        name = self.parts.setdefault((function, argument), f"__part{len(self.parts)}")
        return f"{name}_own", f"{name}_before"

    def measure(self, sql: str, ms: int, groups: Iterable[int]) -> str:
        """SQL of the value of `sql`, whose aggregates range over the last `ms` milliseconds, for rows of `groups`."""
        def value(name: str, argument: str) -> str:
            function, argument = name.lower(), argument.strip()
            if function == "count" and argument in ("*", "1"):
                return "({} + {})".format(*self._part("count", "1", groups))
            kind = None if argument.lower().startswith(("distinct", "all ")) else self._type(argument)
            if kind is not None and function == "count":
                return "({} + {})".format(*self._part("count", argument, groups))
            if kind is not None and function in ("min", "max"):
                return f"{'least' if function == 'min' else 'greatest'}({', '.join(self._part(function, argument, groups))})"
            if isinstance(kind, NumericType) and function == "sum":
                own, before = self._part("sum", argument, groups)
                total = f"coalesce({own} + {before}, {own}, {before})"
                return f"CAST({total} AS DECIMAL({min(38, kind.precision + 10)}, {kind.scale}))" if isinstance(kind, DecimalType) else total
            if isinstance(kind, NumericType) and not isinstance(kind, DecimalType) and function in ("avg", "mean"):
                total = value("sum", f"CAST({argument} AS DOUBLE)")
                return f"({total} / nullif({value('count', argument)}, 0))"
            self.walks = True
            walked = f"CASE WHEN {self._among(groups)} THEN 0L ELSE {self.tiebreak} END"
            return f"{name}({argument}) OVER (PARTITION BY {self.partition}, {walked} ORDER BY {self.t} RANGE BETWEEN {ms} PRECEDING AND CURRENT ROW)"

        return replace_aggregates(sql, value)

    def over(self, sql: str, over: str, groups: Iterable[int]) -> str:
        """SQL of `sql` with its aggregates over the frame of an OVER clause; their arguments become columns of the rows where they can."""
        def value(name: str, argument: str) -> str:
            text = argument.strip()
            if text not in ("*", "1"):
                if text.lower().startswith(("distinct", "all ")) or self._type(text) is None:
                    self.walks = True
                    return f"{name}({argument}) {over}"
                self.users.setdefault(text, set()).update(groups)
                text = self._columns()[text]
            return f"{name}({text}) {over}"

        return replace_aggregates(sql, value)

    def in_blocks(self, rows: DataFrame, lengths: dict[int, int | None]) -> DataFrame:
        """Rows in the blocks of their groups' frames, of `lengths` milliseconds; the frame of a group with None is the event alone."""
        alone = [group for group, ms in lengths.items() if ms is None]
        home = " ".join(f"WHEN {group} THEN {self.tiebreak if ms is None else block_sql(self.t, ms)}" for group, ms in lengths.items())
        parts = "array(__own, __own + 1)" if not alone else f"CASE WHEN {self._among(alone)} THEN array(__own) ELSE array(__own, __own + 1) END"
        back = " ".join(f"WHEN {group} THEN {ms or 0}" for group, ms in lengths.items())
        dealt = rows.selectExpr("*", f"CASE {self.group} {home} END AS __own").selectExpr("*", f"explode({parts}) AS __part")
        return (dealt.selectExpr("* EXCEPT (__own)", "__part = __own AS __home").selectExpr(
            "*", f"CASE WHEN __home THEN {self.t} - CASE {self.group} {back} END ELSE {self.t} END AS __back", *self.arguments()))

    def _among(self, groups: Iterable[int]) -> str:
        return f"{self.group} IN ({', '.join(map(str, sorted(groups)))})"

    def _columns(self) -> dict[str, str]:
        return {argument: f"__argument{i}" for i, argument in enumerate(self.users)}

    def arguments(self) -> list[str]:
        """The aggregates' arguments as columns of the rows, each worked out once and only for the groups that use it."""
        return [f"CASE WHEN {self._among(self.users[argument])} THEN ({argument}) END AS {name}" for argument, name in self._columns().items()]

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add both parts of every aggregate."""
        columns = self._columns()
        forwards = f"OVER (PARTITION BY {self.partition} ORDER BY {self.t} {RUNNING})"
        backwards = f"OVER (PARTITION BY {self.partition} ORDER BY __back DESC {RUNNING})"
        own = [f"{function}(CASE WHEN __home THEN {columns[argument]} END) {forwards} AS {name}_own"
               for (function, argument), name in self.parts.items()]
        before = [f"{function}(CASE WHEN NOT __home THEN {columns[argument]} END) {backwards} AS {name}_before"
                  for (function, argument), name in self.parts.items()]
        return rows.selectExpr("*", *own, *before)
