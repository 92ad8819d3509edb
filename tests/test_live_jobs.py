"""Continuous jobs: cut into batches, stopped, silent and started from a configuration file."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from vigil.operators import points
from vigil.sources.whole_writes import add_whole
from vigil.streaming.jobs import read_sink

MINUTE = 60_000


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Each partition of each state is a store of its own, opened in every batch."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _beat(spark, folder, ms):
    spark.createDataFrame([(ms,)], "ms bigint").select(F.timestamp_millis("ms").alias("timestamp")).write.mode("append").parquet(str(folder / "beats"))


def test_an_interrupted_write_stays_hidden(spark, tmp_path):
    table = str(tmp_path / "table")
    assert add_whole(spark.range(3), table, "batch_id=1") and not add_whole(spark.range(9), table, "batch_id=1")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail for the test"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        add_whole(failing.repartition(5), table, "batch_id=2")
    assert spark.read.parquet(table).count() == 3
    assert add_whole(spark.range(4), table, "batch_id=2") and spark.read.parquet(table).count() == 7
    assert read_sink(spark, str(tmp_path / "none"), "id bigint").count() == 0
