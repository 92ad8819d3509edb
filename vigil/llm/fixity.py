"""Fixity audit of archive replicas by hash trees over ordered offset ranges.

Records of an archive file are hashed by offset.  A node of the tree covers a fixed range of
offsets and hashes what its up to 64 (at the lowest level, 65,536) children have in order.  Two
replicas with equal roots are equal; below roots that differ, only differing nodes are descended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import written

# Offset bits that each level leaves out: ranges of 64 KiB, 4 MiB, 256 MiB, 16 GiB, and the whole file.
LEVELS = (16, 22, 28, 34, 63)


@dataclass
class HashTree:
    """`records` has a digest for each file and offset; `nodes` one for each level and range."""

    records: DataFrame
    nodes: DataFrame


def _multiset(digest: Column) -> Column:
    """A digest of equal-offset records that does not depend on their order, from sums that Spark
    takes before it shuffles; so even an offset that many rows share needs no gathering."""
    parts = [F.sum(F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")).cast("string") for i in range(4)]
    return F.unhex(F.sha2(F.concat_ws(",", F.count("*").cast("string"), *parts), 256))


def build_tree(records: DataFrame, file_col: str, offset_col: str, content_cols: list[str], name: str) -> HashTree:
    """Hash `records` into a tree, stored under `name` in the shared scratch folder.

    Null and empty contents differ.  Records without an offset come under offset -1; a null file
    is a file of its own; repeated records count as often as they are there.
    """
    content = F.to_json(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(content_cols)]))
    leaves = (records.select(F.col(file_col).cast("string").alias("file"), F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("offset"),
                             F.sha2(content, 256).alias("digest"))
              .groupBy("file", "offset").agg(_multiset(F.col("digest")).alias("digest")))
    leaves = written(leaves, f"{name}-records")
    below, nodes = leaves.withColumnRenamed("offset", "start"), None
    for level, bits in enumerate(LEVELS):
        start = F.shiftleft(F.shiftright("start", bits), bits) if bits < 63 else F.lit(0).cast("long")
        children = F.array_sort(F.collect_list(F.struct("start", "digest")))
        below = (below.groupBy("file", start.alias("range")).agg(children.alias("children"))
                 .select("file", F.col("range").alias("start"), F.unhex(F.sha2(F.to_json("children").cast("binary"), 256)).alias("digest")))
        level_nodes = below.withColumn("level", F.lit(level))
        nodes = level_nodes if nodes is None else nodes.unionByName(level_nodes)
    return HashTree(leaves, written(nodes, f"{name}-nodes"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of file and start whose digests differ or that one side lacks."""
    right = right.select(F.col("file").alias("other_file"), F.col("start").alias("other_start"), F.col("digest").alias("replica_digest"))
    both = left.join(right, F.col("file").eqNullSafe(F.col("other_file")) & (F.col("start") == F.col("other_start")), "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("replica_digest"))).select(
        F.when(F.col("start").isNotNull(), F.col("file")).otherwise(F.col("other_file")).alias("file"),
        F.coalesce("start", "other_start").alias("start"), "digest", "replica_digest")


def compare_trees(tree: HashTree, replica: HashTree) -> DataFrame:
    """Where two replicas differ: `file`, `offset`, both digests, and `finding`: `altered`, `missing`
    (the replica lacks the record) or `extra` (only the replica has it).  Equal replicas give no row."""
    wrong = None
    for level in range(len(LEVELS) - 1, -2, -1):
        sides = []
        for side in (tree, replica):
            rows = (side.nodes.where(F.col("level") == level) if level >= 0 else side.records.withColumnRenamed("offset", "start")).select("file", "start", "digest")
            if wrong is not None:
                bits = LEVELS[level + 1]
                up = F.shiftleft(F.shiftright("start", bits), bits) if bits < 63 else F.lit(0).cast("long")
                parent = wrong.select(F.col("file").alias("parent_file"), F.col("start").alias("parent_start"))
                rows = rows.join(parent, F.col("file").eqNullSafe(F.col("parent_file")) & (up == F.col("parent_start")), "left_semi")
            sides.append(rows)
        wrong = _differing(*sides)
    finding = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return wrong.select("file", F.col("start").alias("offset"), finding.alias("finding"),
                        F.lower(F.hex("digest")).alias("digest"), F.lower(F.hex("replica_digest")).alias("replica_digest"))
