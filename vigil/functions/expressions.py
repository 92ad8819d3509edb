"""Turning rule text (Spark SQL snippets) into columns.

Rules carry Spark SQL: key expressions, aggregate measures, a Boolean condition over the
measures, and a message with `@ expr @` placeholders.  Spark parses and analyses all of it;
nothing here parses SQL.  Measure names are replaced by the columns that hold the measures.  Where a name
might stand for something else, it is bound with a lambda variable instead, which shadows columns of the
same name:  `transform(array(<measure column>), s -> s > 5)[0]`.  Spark doesn't compile lambda functions.
"""

from __future__ import annotations

import contextlib
import functools
import logging
import re
from collections.abc import Callable, Iterator

from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_ident(name: str) -> str:
    """Back-quote an identifier for use inside SQL text."""
    return "`" + name.replace("`", "``") + "`"


def bind_names(sql: str, bindings: list[tuple[str, str]]) -> str:
    """SQL text that evaluates `sql` with each name bound to the value of a column.

    `bindings` pairs a name with the column holding its value.
    """
    columns = {name.lower(): column for name, column in reversed(bindings)}
    replaced = _with_columns(sql, columns)
    if replaced is not None:
        return f"({replaced})"
    text = f"({sql})"
    used = {name.lower() for name in identifiers(sql)}
    for name, column in reversed(bindings):
        if name.lower() not in used and not name[:1].isdigit():
            continue
        text = f"transform(array({quote_ident(column)}), {quote_ident(name)} -> {text})[0]"
    return text


@functools.cache
def _keywords() -> frozenset[str]:
    """The words that can mean something in Spark SQL without being a name."""
    return frozenset(row.keyword.lower() for row in SparkSession.active().sql("SELECT keyword FROM sql_keywords()").collect())


def _with_columns(sql: str, columns: dict[str, str]) -> str | None:
    """`sql` with bare names put as columns, or None where one of them may be no column: a parameter, an alias, a part of a literal."""
    if any(not name.isidentifier() for name in columns) or re.search("->|=>|::|--|/[*]", sql):
        return None
    out, end = [], 0
    for first, after, name in _bare_names(sql):
        if name.lower() not in columns:
            continue
        if name.lower() in _keywords() or re.search(r"\w$|\bas\s+$", sql[:first], re.IGNORECASE) or re.match(r"\s*['\"]", sql[after:]):
            return None
        out += [sql[end:first], quote_ident(columns[name.lower()])]
        end = after
    return "".join([*out, sql[end:]])


def split_placeholders(template: str) -> list[tuple[bool, str]]:
    """Split a message into (is_expression, text) parts.

    Text between a pair of '@' is an expression (trimmed); an unpaired trailing '@' and
    everything after it stay literal.
    """
    parts = template.split("@")
    out: list[tuple[bool, str]] = []
    last = len(parts) - 1
    for i, part in enumerate(parts):
        if i % 2 == 0:
            out.append((False, part))
        elif i < last:
            out.append((True, part.strip()))
        else:
            out.append((False, "@" + part))
    return [p for p in out if p[0] or p[1]]


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding `value` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_list(values) -> str:
    return ", ".join(sql_string(v) for v in values)


def render_template_sql(template: str | None, bindings: list[tuple[str, str]]) -> str:
    """SQL filling each '@ expr @' with the expression's value as text ('null' for null)."""
    if template is None:
        return "CAST(NULL AS STRING)"
    pieces = []
    for is_expr, text in split_placeholders(template):
        if is_expr:
            pieces.append(f"coalesce(CAST({bind_names(text, bindings)} AS STRING), 'null')")
        else:
            pieces.append(sql_string(text))
    if not pieces:
        return "''"
    return "concat(" + ", ".join(pieces) + ")"


def render_template(template: str | None, bindings: list[tuple[str, str]]) -> Column:
    """Column filling each '@ expr @' with the expression's value as text ('null' for null)."""
    return F.expr(render_template_sql(template, bindings))


def key_label_sql(key_exprs: list[str]) -> str:
    """'{expr=value;...}' in list order; values as text, null as 'null'; no keys gives '{}'."""
    items = []
    for i, k in enumerate(key_exprs):
        prefix = (";" if i else "") + k + "="
        items.append(sql_string(prefix))
        items.append(f"coalesce(CAST(({k}) AS STRING), 'null')")
    return "concat(" + ", ".join(["'{'", *items, "'}'"]) + ")"


def key_label(key_exprs: list[str]) -> Column:
    return F.expr(key_label_sql(key_exprs))


def analysed_type(df: DataFrame, column: Column):
    """The data type `column` has over `df`, or None when Spark cannot parse or resolve it."""
    try:
        return df.select(column).schema.fields[0].dataType
    except Exception:
        return None


@contextlib.contextmanager
def quiet_analysis():
    """Silence the error log of expected analysis failures while rules are being checked."""
    log = PySparkLogger.getLogger("SQLQueryContextLogger")
    level = log.level
    log.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        log.setLevel(level)


def analysed_types(df: DataFrame, columns: dict, aggregate: bool = False) -> dict:
    """Data type of each named column over `df` (None when it does not resolve).

    All columns are analysed in one `select`; only when that fails is the batch split in
    halves, so a rule table with a few broken expressions costs a handful of analyses.
    """
    with quiet_analysis():
        return _analysed_types(df, columns, aggregate)


def _analysed_types(df: DataFrame, columns: dict, aggregate: bool) -> dict:
    names = list(columns)
    if not names:
        return {}
    try:
        cols = [columns[n].alias(f"__a{i}") for i, n in enumerate(names)]
        fields = (df.agg(*cols) if aggregate else df.select(*cols)).schema.fields
        return {n: f.dataType for n, f in zip(names, fields)}
    except Exception:
        if len(names) == 1:
            return {names[0]: None}
    half = len(names) // 2
    out = _analysed_types(df, {n: columns[n] for n in names[:half]}, aggregate)
    out.update(_analysed_types(df, {n: columns[n] for n in names[half:]}, aggregate))
    return out


def safe_expr(sql: str):
    """F.expr(sql), or None when the text does not parse."""
    with quiet_analysis():
        try:
            return F.expr(sql)
        except Exception:
            return None


# Built-in Spark SQL aggregate functions that may appear in rule conditions; a call to one of
# them inside a frame condition is evaluated over the frame.
AGGREGATE_FUNCTIONS = frozenset("""
any any_value approx_count_distinct approx_percentile array_agg avg bit_and bit_or bit_xor
bool_and bool_or collect_list collect_set corr count count_if covar_pop covar_samp every
first first_value kurtosis last last_value listagg max max_by mean median min min_by mode
percentile percentile_approx product skewness some std stddev stddev_pop stddev_samp
regr_avgx regr_avgy regr_count regr_intercept regr_r2 regr_slope regr_sxx regr_sxy regr_syy
string_agg sum try_avg try_sum var_pop var_samp variance
""".split())


def _quoted_end(text: str, i: int) -> int:
    quote = text[i]
    j = i + 1
    while j < len(text):
        if text[j] == "\\" and quote != "`":
            j += 2
            continue
        if text[j] == quote:
            return j + 1
        j += 1
    return len(text)


def _call_end(text: str, open_paren: int) -> int:
    depth = 0
    j = open_paren
    while j < len(text):
        ch = text[j]
        if ch in "'\"`":
            j = _quoted_end(text, j)
            continue
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return j + 1
        j += 1
    return len(text)


def replace_aggregates(sql: str, replace: Callable[[str, str], str]) -> str:
    """Rule SQL with every aggregate call, given as (function name, argument text), put as `replace` returns it.

    This only finds the extent of each aggregate call (names, quotes and parentheses); Spark parses
    the result.
    """
    out = []
    i = 0
    n = len(sql)
    while i < n:
        ch = sql[i]
        if ch in "'\"`":
            j = _quoted_end(sql, i)
            out.append(sql[i:j])
            i = j
            continue
        if ch.isalpha() or ch == "_":
            j = i
            while j < n and (sql[j].isalnum() or sql[j] == "_"):
                j += 1
            name = sql[i:j]
            k = j
            while k < n and sql[k].isspace():
                k += 1
            before = sql[:i].rstrip()
            if (k < n and sql[k] == "(" and name.lower() in AGGREGATE_FUNCTIONS
                    and not before.endswith(".")):
                end = _call_end(sql, k)
                closed = sql[end - 1] == ")"
                out.append(replace(name, sql[k + 1:end - 1]) if closed else sql[i:end])
                i = end
                continue
            out.append(name)
            i = j
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def frame_aggregates(sql: str, over: str) -> str:
    """Rule SQL with `over` (an OVER clause) attached to every aggregate call.

    Aggregates in a frame condition range over the frame while bare columns refer to the
    current event; Spark expresses that as `agg(...) OVER (frame)`.
    """
    return replace_aggregates(sql, lambda name, argument: f"{name}({argument}) {over}")


def _bare_names(sql: str) -> Iterator[tuple[int, int, str]]:
    """Begin, end and text of each name outside quotes that is not a field after '.' and not a function name."""
    i, n = 0, len(sql)
    while i < n:
        ch = sql[i]
        if ch in "'\"":
            i = _quoted_end(sql, i)
            continue
        if ch == "`":
            j = _quoted_end(sql, i)
            yield i, j, sql[i + 1:j - 1].replace("``", "`")
            i = j
            continue
        if ch.isalpha() or ch == "_":
            j = i
            while j < n and (sql[j].isalnum() or sql[j] == "_"):
                j += 1
            k = j
            while k < n and sql[k].isspace():
                k += 1
            if not sql[:i].rstrip().endswith(".") and not (k < n and sql[k] == "("):
                yield i, j, sql[i:j]
            i = j
            continue
        i += 1


def identifiers(sql: str) -> set[str]:
    """Bare names in rule SQL (outside quotes, not a field after '.', not a function name).

    A superset of the columns the text can reference; used only to drop columns that no
    rule can touch before rows are copied and shuffled.
    """
    return {name for _, _, name in _bare_names(sql)}
