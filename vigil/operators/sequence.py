"""Skew-safe neighbour lookups along a time order.

`lead`/`lag` over `Window.partitionBy(key)` puts a whole key into one task, so a key that
holds a third of all rows becomes a third of the job on one core.  These helpers split each
key by time bucket: the neighbour is found inside the bucket when it exists there, and the
few rows at bucket edges get it from a small per-bucket summary (one row per key and bucket).
The summary grows with the number of buckets, never with the rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def _bucket(t: str, bucket_ms: int) -> Column:
    return F.floor(F.col(t) / F.lit(bucket_ms)).cast("long")


def _join_edges(rows: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on `keys`, where null keys match each other."""
    renamed = edges.withColumnsRenamed({k: f"__edge_{i}" for i, k in enumerate(keys)})
    on = [F.col(k).eqNullSafe(F.col(f"__edge_{i}")) for i, k in enumerate(keys)]
    return rows.join(renamed, on, "left").drop(*[f"__edge_{i}" for i in range(len(keys))])


def with_next_time(df: DataFrame, group: list[str], t: str, tiebreak: str, out: str,
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add `out`: the time of the next row of the same group in (t, tiebreak) order, or null."""
    b = "__seq_b"
    inner = Window.partitionBy(*group, b).orderBy(t, tiebreak)
    staged = df.withColumn(b, _bucket(t, bucket_ms)).withColumn("__seq_in", F.lead(t).over(inner))
    firsts = staged.groupBy(*group, b).agg(F.min(t).alias("__seq_first"))
    by_bucket = Window.partitionBy(*group).orderBy(b)
    edges = firsts.select(*group, b, F.lead("__seq_first").over(by_bucket).alias("__seq_next_first"))
    return (_join_edges(staged, edges, [*group, b])
            .withColumn(out, F.coalesce("__seq_in", "__seq_next_first"))
            .drop(b, "__seq_in", "__seq_next_first"))


def with_prev_value(df: DataFrame, group: list[str], t: str, tiebreak: str, value: str,
                    out: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add `out`: `value` of the previous row of the same group in (t, tiebreak) order, or null."""
    b = "__seq_b"
    inner = Window.partitionBy(*group, b).orderBy(t, tiebreak)
    staged = (df.withColumn(b, _bucket(t, bucket_ms))
              .withColumn("__seq_rn", F.row_number().over(inner))
              .withColumn("__seq_in", F.lag(value).over(inner)))
    lasts = staged.groupBy(*group, b).agg(
        F.max_by(F.col(value), F.struct(F.col(t), F.col(tiebreak))).alias("__seq_last"))
    by_bucket = Window.partitionBy(*group).orderBy(b)
    edges = lasts.select(*group, b, F.lag("__seq_last").over(by_bucket).alias("__seq_prev_last"))
    return (_join_edges(staged, edges, [*group, b])
            .withColumn(out, F.when(F.col("__seq_rn") == 1, F.col("__seq_prev_last"))
                        .otherwise(F.col("__seq_in")))
            .drop(b, "__seq_rn", "__seq_in", "__seq_prev_last"))


def with_running_max_before(df: DataFrame, order_t: str, tiebreak: str, value: str, out: str,
                            bucket_ms: int = DEFAULT_BUCKET_MS, once: bool = False) -> DataFrame:
    """Add `out`: the greatest `value` among rows strictly earlier in (order_t, tiebreak) order.

    `order_t` is a millisecond column.  This is a global prefix maximum: rows are split into
    time buckets, each bucket computes its own running maximum in parallel, and a prefix over
    the per-bucket maxima (one row per bucket) carries the state between buckets.  With `once`,
    a row that equals the one before it in (order_t, tiebreak) is a copy and is left out.
    """
    b = "__seq_b"
    order = Window.partitionBy(b).orderBy(order_t, tiebreak)
    staged = df.withColumn(b, _bucket(order_t, bucket_ms))
    before = F.max(value).over(order.rowsBetween(Window.unboundedPreceding, -1))
    if once:
        place = F.struct(order_t, tiebreak)
        staged = (staged.withColumns({"__seq_in": before, "__seq_copy": F.coalesce(F.lag(place).over(order) == place, F.lit(False))})
                  .where(~F.col("__seq_copy")).drop("__seq_copy"))
    else:
        staged = staged.withColumn("__seq_in", before)
    per_bucket = df.groupBy(_bucket(order_t, bucket_ms).alias(b)).agg(F.max(value).alias("__seq_bmax"))
    prefix = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(b, F.max("__seq_bmax").over(prefix).alias("__seq_carry"))
    return (staged.join(carry, [b], "left")
            .withColumn(out, F.greatest("__seq_in", "__seq_carry"))
            .drop(b, "__seq_in", "__seq_carry"))


def with_carried_max(df: DataFrame, group: list[str], t: str, tiebreak: str, value: str, out: str,
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add `out`: the greatest `value` of the group up to and including the row, in (t, tiebreak) order; nulls are skipped."""
    b = "__seq_b"
    inner = Window.partitionBy(*group, b).orderBy(t, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn(b, _bucket(t, bucket_ms)).withColumn("__seq_in", F.max(value).over(inner))
    per_bucket = staged.groupBy(*group, b).agg(F.max(value).alias("__seq_bmax"))
    earlier = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*group, b, F.max("__seq_bmax").over(earlier).alias("__seq_carry"))
    return (_join_edges(staged, carry, [*group, b])
            .withColumn(out, F.greatest("__seq_in", "__seq_carry")).drop(b, "__seq_in", "__seq_carry"))
