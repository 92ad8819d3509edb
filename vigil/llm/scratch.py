"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vigil.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a new table in the shared checkpoint folder and read it back.

    What is built on it starts from these files, also after executors are lost.  The files stay
    until the folder is cleaned, as with Spark's own checkpoints.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
