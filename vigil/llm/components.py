"""Connected components of a graph of links, by stars that grow until each component is one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of `links` (columns `a` and `b`, no nulls): `id` and `component`, the least node reachable.

    In turn every node hands its larger neighbours, then its smaller ones, to the least node it
    knows.  Each turn is a written table; their number grows with the logarithm of the graph.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        links = written(links, "links")
        ends = links.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            links.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty():
            roots = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(roots)
        both = links.select("high", "low").unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        grown = links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low")).unionAll(
            least.where("node <> least").select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()
        least = grown.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), "least")
        links = grown.join(least, grown["high"] == least["node"]).where("low <> least").select(
            F.col("low").alias("high"), F.col("least").alias("low")).unionAll(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()
