"""A replayed table comes chunk by chunk in its order of arrival, whatever the number of files."""

import pytest
from pyspark.sql import functions as F

from vigil.operators.sequence import with_running_max_before


def test_copies_are_left_out_where_the_order_of_arrival_is_known(spark):
    rows = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (2, 10, 9), (3, 20, 7), (3, 20, 7), (4, 3_600_001, 1)], "id long, arrived long, ms long")
    found = with_running_max_before(rows.repartition(3), "arrived", "id", "ms", "before", once=True).orderBy("id").select("id", "before")
    assert [tuple(row) for row in found.collect()] == [(1, None), (2, 5), (3, 9), (4, 9)]
    assert with_running_max_before(rows, "arrived", "id", "ms", "before").agg(F.count("*")).first()[0] == 6
