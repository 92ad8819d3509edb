"""Loading the landing tables and removing replayed copies."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table `name` stored under the folder `root`."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written to `path` yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def once_per(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of `key`, for tables whose rows equal in `key` are replayed copies.

    This is a hash aggregation on the key, so partial de-duplication happens map-side
    before the shuffle and a replay storm never concentrates more than its distinct keys.
    """
    return df.dropDuplicates([key])


def uplink_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded uplinks, one row per ingest_id."""
    return once_per(read_table(spark, root, "uplinks"), "ingest_id")
