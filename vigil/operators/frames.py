"""Trailing frames over same-key events, evaluated with window functions.

A frame ends at the current event: a time frame holds same-key events with
t - W <= t' <= t (all same-millisecond peers included), a last-N frame the event and the N-1
before it in (t, id) order.  Keys are split by time bucket when every frame is a time frame:
each row is also copied into the later buckets its frames can reach, so each bucket is a
self-contained task and a hot key spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.expressions import frame_aggregates, quote_ident
from vigil.operators.sequence import DEFAULT_BUCKET_MS

Frame = tuple[str, int]


def time_frame(ms: int) -> Frame:
    return ("range", int(ms))


def count_frame(n: int) -> Frame:
    return ("rows", int(n))


def over_sql(partition: list[str], frame: Frame, t: str, tiebreak: str) -> str:
    part = ", ".join(quote_ident(c) for c in partition)
    kind, size = frame
    if kind == "range":
        return f"OVER (PARTITION BY {part} ORDER BY {t} RANGE BETWEEN {size} PRECEDING AND CURRENT ROW)"
    return f"OVER (PARTITION BY {part} ORDER BY {t}, {tiebreak} ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW)"


def carry_predecessors(shuffled: DataFrame, keys: list[str], n1_sql: str, t: str, tiebreak: str,
                       only: str = "true") -> DataFrame:
    """The N-1 newest rows before each time bucket of a key, as context rows of that bucket.

    `shuffled` holds rows partitioned by (*keys, __part) with a Boolean __home; `n1_sql`
    gives N-1 per row (the largest last-N frame of its group, minus one) and `only` limits
    the groups that need it.  Each non-empty bucket holds at least one row, so the N-1 newest
    rows before a bucket lie in the tails (last N-1 rows) of the previous N-1 non-empty
    buckets.  Only tails, one row per bucket and the carry itself are handled: a few rows
    per bucket, never a whole key.
    """
    part = ", ".join(quote_ident(c) for c in [*keys, "__part"])
    grp = ", ".join(quote_ident(c) for c in keys)
    home = (shuffled.where(f"__home AND ({only})")
            .selectExpr("*", f"lag({tiebreak}) OVER (PARTITION BY {part} ORDER BY {t}, {tiebreak}) AS __prev")
            .where(f"__prev IS NULL OR __prev != {tiebreak}").drop("__prev")
            .selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY {t}, {tiebreak}) AS __hrn",
                        f"count(1) OVER (PARTITION BY {part}) AS __hcnt", f"{n1_sql} AS __n1"))
    buckets = (home.where("__hrn = 1").select(*keys, "__part")
               .selectExpr("*", f"row_number() OVER (PARTITION BY {grp} ORDER BY __part) AS __k"))
    # Keys may be null (a null key is a group of its own), so the joins are null-safe.
    b1 = buckets.select(*[F.col(k).alias(f"__b_{i}") for i, k in enumerate(keys)],
                        F.col("__part").alias("__b_part"), F.col("__k").alias("__j"))
    tail_rows = home.where("__hrn > __hcnt - __n1")
    on1 = [tail_rows[k].eqNullSafe(b1[f"__b_{i}"]) for i, k in enumerate(keys)] + \
        [tail_rows["__part"] == b1["__b_part"]]
    tails = (tail_rows.join(b1, on1)
             .withColumn("__k", F.explode(F.sequence(F.col("__j") + 1, F.col("__j") + F.col("__n1"))))
             .drop("__part", "__j", "__b_part", *[f"__b_{i}" for i in range(len(keys))]))
    b2 = buckets.select(*[F.col(k).alias(f"__b_{i}") for i, k in enumerate(keys)],
                        F.col("__part").alias("__part"), F.col("__k").alias("__bk"))
    on2 = [tails[k].eqNullSafe(b2[f"__b_{i}"]) for i, k in enumerate(keys)] + [tails["__k"] == b2["__bk"]]
    carry = (tails.join(b2, on2).drop("__bk", *[f"__b_{i}" for i in range(len(keys))])
             .selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY {t} DESC, {tiebreak} DESC) AS __c")
             .where("__c <= __n1")
             .withColumn("__home", F.lit(False)))
    return carry.select(*shuffled.columns)


def split_by_bucket(staged: DataFrame, keys: list[str], n1_sql: str | None, t: str, tiebreak: str,
                    only: str = "true", held: list | None = None) -> DataFrame:
    """Partition rows by (*keys, __part) and, for last-N frames, add the carried predecessors.

    The partitioned rows are persisted (memory, then disk) when a carry is needed, so the carry
    and the frames read them once; the union keeps the hash partitioning, so rows are shuffled
    once.  Persisted frames are appended to `held` for the caller to release.
    """
    nparts = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = staged.repartition(nparts, *keys, "__part")
    if n1_sql is None:
        return shuffled
    shuffled = shuffled.persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(shuffled)
    carry = carry_predecessors(shuffled, keys, n1_sql, t, tiebreak, only).repartition(nparts, *keys, "__part")
    return shuffled.unionByName(carry)


def framed(df: DataFrame, keys: list[str], measures: list[tuple[str, str, Frame]],
           t: str = "received_at", tiebreak: str = "ingest_id",
           bucket_ms: int = DEFAULT_BUCKET_MS, dedupe: bool = True) -> DataFrame:
    """Add one column per (name, aggregate SQL, frame), computed over same-key trailing frames.

    `df` may hold replayed copies (equal `tiebreak`); with `dedupe` they count once and one
    row per `tiebreak` value is returned.  Aggregates in the SQL range over the frame; bare
    columns refer to the current row.  Keys are split by time bucket: time frames copy rows
    forward into the buckets they reach, last-N frames carry the N-1 rows before each bucket.
    """
    reach = max([fr[1] for _, _, fr in measures if fr[0] == "range"] or [0])
    nmax = max([fr[1] for _, _, fr in measures if fr[0] == "rows"] or [1])
    size = max(bucket_ms, 4 * reach)
    home = F.floor(F.col(t) / F.lit(size)).cast("long")
    last = F.floor((F.col(t) + F.lit(reach)) / F.lit(size)).cast("long")
    staged = df.withColumn("__home_b", home).withColumn("__part", F.explode(F.sequence(home, last))) \
        .withColumn("__home", F.col("__part") == F.col("__home_b")).drop("__home_b")
    staged = split_by_bucket(staged, keys, str(nmax - 1) if nmax > 1 else None, t, tiebreak)
    partition = [*keys, "__part"]
    if dedupe:
        part = ", ".join(quote_ident(c) for c in partition)
        staged = (staged.selectExpr("*", f"lag({tiebreak}) OVER (PARTITION BY {part} ORDER BY {t}, {tiebreak}) AS __prev")
                  .where(f"__prev IS NULL OR __prev != {tiebreak}").drop("__prev"))
    out = staged.selectExpr(
        "*", *[f"{frame_aggregates(sql, over_sql(partition, fr, t, tiebreak))} AS {quote_ident(name)}"
               for name, sql, fr in measures])
    return out.where("__home").drop("__part", "__home")


def time_frame_sizes(events: DataFrame, sizes_ms: list[int], key: str = "devEUI",
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per event and frame size W: how many same-key events fall in [t - W, t]."""
    cols = [(f"__n{w}", "count(1)", time_frame(w)) for w in sizes_ms]
    f = framed(events.select("ingest_id", "received_at", key), [key], cols, bucket_ms=bucket_ms)
    stack = F.explode(F.array(*[F.struct(F.lit(w).cast("long").alias("window_ms"),
                                         F.col(f"__n{w}").alias("frame_size")) for w in sizes_ms]))
    return f.select("ingest_id", stack.alias("s")).select("ingest_id", "s.window_ms", "s.frame_size")


def count_frame_sizes(events: DataFrame, counts: list[int], key: str = "devEUI") -> DataFrame:
    """Per event and N: size of its last-N frame and the id of the frame's oldest event."""
    cols = []
    for n in counts:
        cols.append((f"__n{n}", "count(1)", count_frame(n)))
        cols.append((f"__o{n}", "min_by(ingest_id, struct(received_at, ingest_id))", count_frame(n)))
    f = framed(events.select("ingest_id", "received_at", key), [key], cols)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("event_count"), F.col(f"__n{n}").alias("frame_size"),
                                         F.col(f"__o{n}").alias("oldest_id")) for n in counts]))
    return f.select("ingest_id", stack.alias("s")).select("ingest_id", "s.event_count", "s.frame_size", "s.oldest_id")


def frame_evidence(events: DataFrame, window_ms: int, key: str = "devEUI",
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per event: its time frame's event ids, newest first, and their number."""
    cols = [("size", "count(1)", time_frame(window_ms)),
            ("__ev", "collect_list(struct(received_at, ingest_id))", time_frame(window_ms))]
    f = framed(events.select("ingest_id", "received_at", key), [key], cols, bucket_ms=bucket_ms)
    return f.select("ingest_id", "size",
                    F.transform(F.sort_array("__ev", asc=False), lambda x: x["ingest_id"]).alias("evidence"))


def retained_history(events: DataFrame, cut_ms: int, window_ms: int, max_count: int,
                     key: str = "devEUI", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Events a frame evaluator must keep at cut time C: inside [C - W, C] or among the K newest.

    The K newest per key are found in two steps (K per key and time bucket, then K per key
    among those), so no key is ever sorted whole in one task.
    """
    upto = events.where(F.col("received_at") <= cut_ms)
    recent = upto.where(F.col("received_at") >= cut_ms - window_ms).withColumn("__keep", F.lit(True))
    if max_count <= 0:
        return recent.drop("__keep")
    older = upto.where(F.col("received_at") < cut_ms - window_ms)
    b = F.floor(F.col("received_at") / F.lit(bucket_ms))
    order = ", ".join(["received_at DESC", "ingest_id DESC"])
    k = quote_ident(key)
    stage = (older.withColumn("__b", b)
             .selectExpr("*", f"row_number() OVER (PARTITION BY {k}, __b ORDER BY {order}) AS __r1")
             .where(f"__r1 <= {max_count}"))
    newest = (stage.selectExpr("*", f"row_number() OVER (PARTITION BY {k} ORDER BY {order}) AS __r2")
              .where(f"__r2 <= {max_count}"))
    # A key's K newest overall include its recent rows; older rows fill up the rest of K.
    recent_per_key = recent.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__recent"))
    newest = (newest.join(recent_per_key, F.col(key).eqNullSafe(F.col("__key")), "left")
              .where(F.col("__r2") + F.coalesce(F.col("__recent"), F.lit(0)) <= max_count))
    cols = events.columns
    return recent.select(*cols).unionByName(newest.select(*cols))
