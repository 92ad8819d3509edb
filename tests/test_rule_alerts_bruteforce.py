"""Flagship rule alerts equal an independent evaluation: frames built by joining each event to
its frame members and aggregating by group (quadratic, so only for small tables)."""

import os

from pyspark.sql import functions as F

from vigil.functions.expressions import bind_names, render_template_sql
from vigil.operators import rule_engine
from vigil.operators.rules import RuleBook


def brute_force(uplinks, book):
    ev = uplinks.dropDuplicates(["ingest_id"])
    parts = []
    for r in book.valid("condition"):
        pop = (ev.where(r.wants_sql()).withColumn("__label", F.expr(r.label_sql()))
               .withColumn("__rn", F.expr("row_number() OVER (PARTITION BY __label ORDER BY received_at, ingest_id)")))
        cand = pop.where(r.in_force_sql()).select(
            F.col("ingest_id").alias("a_id"), F.col("received_at").alias("a_t"),
            F.col("__label").alias("a_label"), F.col("__rn").alias("a_rn"))
        kind, size = r.frame
        if kind == "range":
            cond = (F.col("__label") == F.col("a_label")) & F.col("received_at").between(F.col("a_t") - size, F.col("a_t"))
        else:
            cond = (F.col("__label") == F.col("a_label")) & F.col("__rn").between(F.col("a_rn") - size + 1, F.col("a_rn"))
        names = r.measure_names
        agg = cand.join(pop, cond).groupBy("a_id").agg(
            F.count(F.lit(1)).alias("frame_size"), *[F.expr(r.measures[n]).alias(f"__m{i}") for i, n in enumerate(names)])
        cur = agg.join(ev, agg["a_id"] == ev["ingest_id"])
        bindings = [(n, f"__m{i}") for i, n in enumerate(names)]
        cond_sql = bind_names(r.condition, bindings)
        parts.append(cur.where(f"coalesce({cond_sql}, false)").selectExpr(
            f"'{r.rule_id}' AS rule_id", f"CAST({r.version} AS BIGINT) AS version", "ingest_id", "frame_size",
            f"{render_template_sql(r.detail, bindings)} AS detail"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_rule_alerts_equal_pairwise_evaluation(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    uplinks = spark.read.parquet(os.path.join(root, "uplinks.parquet"))
    rules = spark.read.parquet(os.path.join(root, "rule_versions.parquet"))
    book = RuleBook.load(rules, uplinks)
    got = rule_engine.rule_alerts(uplinks, book).select("rule_id", "version", "ingest_id", "frame_size", "detail")
    want = brute_force(uplinks, book)
    g = sorted(tuple(r) for r in got.collect())
    w = sorted(tuple(r) for r in want.collect())
    assert len(g) == len(w)
    assert g == w


def test_rule_alerts_survive_small_time_buckets(spark, data_root):
    """Splitting keys into many time buckets (hot-key protection) does not change results."""
    root = os.path.join(data_root, "sf0.001")
    uplinks = spark.read.parquet(os.path.join(root, "uplinks.parquet"))
    rules = spark.read.parquet(os.path.join(root, "rule_versions.parquet"))
    book = RuleBook.load(rules, uplinks)
    a = rule_engine.rule_alerts(uplinks, book)
    b = rule_engine.rule_alerts(uplinks, book, bucket_ms=60_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
