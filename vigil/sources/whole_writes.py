"""Adding rows to a Parquet table as a whole, or not at all.

Rows are written to a hidden folder first, which is then renamed to a folder of the table.  Readers see
them only when they are complete, and what an interrupted attempt left stays hidden.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vigil.session import scratch_path


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for `path`, and a function that makes its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def make_folder(spark: SparkSession, path: str) -> str:
    """Make sure that `path` is a folder, so that a stream can start to read it."""
    fs, make = _file_system(spark, path)
    fs.mkdirs(make(path))
    return path


def add_whole(rows: DataFrame, path: str, part: str, partition_by: list[str] | None = None) -> bool:
    """Add `rows` to the table at `path` as its folder `part` (`name=value`); returns False if that is there already."""
    fs, make = _file_system(rows.sparkSession, path)
    target = make(os.path.join(path, part))
    if fs.exists(target):
        return False
    staged = os.path.join(path, "_staged", uuid.uuid4().hex)
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(staged)
    if not fs.rename(make(staged), target):
        raise OSError(f"{part} could not be added to {path}")
    return True


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows` written as a new table in the shared checkpoint folder and read back, so that what follows doesn't compute them again."""
    path = scratch_path(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
