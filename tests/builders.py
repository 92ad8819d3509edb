"""Small hand-built inputs with the same schemas as the landing tables."""

import datetime as dt
import os


UTC = dt.timezone.utc


def schema_of(spark, root, table):
    return spark.read.parquet(os.path.join(root, "sf0.001", f"{table}.parquet")).schema


def uplinks(spark, root, rows):
    """rows: dicts with any uplink columns; ingested_at defaults to received_at."""
    schema = schema_of(spark, root, "uplinks")
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        rec.update(r)
        rec.setdefault("ingest_id", i)
        if rec["ingest_id"] is None:
            rec["ingest_id"] = i
        if rec["ingested_at"] is None:
            rec["ingested_at"] = dt.datetime.fromtimestamp(rec["received_at"] / 1000, UTC)
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def rules(spark, root, rows):
    schema = schema_of(spark, root, "rule_versions")
    full = []
    for r in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update({"version": 1, "valid_from": dt.datetime(2024, 1, 1, tzinfo=UTC), "kind": "condition",
                    "key_exprs": ["devEUI"], "device_expr": "devEUI", "measures": {}, "detail": "x"})
        rec.update(r)
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def ms(seconds: float) -> int:
    return int(seconds * 1000)
