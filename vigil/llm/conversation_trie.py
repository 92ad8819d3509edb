"""The prefix trie of conversations, and how many words it would save to keep each shared beginning once.

Conversations that begin with the same turns share the nodes of those turns.  Totals over subtrees
come from an Euler tour: each node has an arc that enters it and one that leaves it, each arc is
linked to the next one, and running sums along that list are read off where a node is entered and
left.  So the depth of the trie and the number of children of a node set no limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.list_ranking import sums_to_end
from vigil.llm.scratch import written
from vigil.operators.sequence import with_next_time

BLOCK = 4096  # turns or ids that are put in order together
NO_ID = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, block: Column, order: list[Column | str], values: dict[str, Column]) -> DataFrame:
    """Add the running sum of each of `values` within `conv_id`; blocks come in order and are summed apart."""
    rows = rows.withColumn("block", block)
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "block").agg(*[F.sum(value).alias(name) for name, value in values.items()]).select(
        "conv_id", "block", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in values])
    summed = rows.select("*", *[F.sum(value).over(inside).alias(f"{name}_inside") for name, value in values.items()]).join(carried, ["conv_id", "block"])
    return summed.select(*rows.drop("block").columns, *[(F.col(f"{name}_inside") + F.col(f"{name}_before")).alias(name) for name in values])


def with_places(turns: DataFrame) -> DataFrame:
    """`conv_id`, `role`, `text` and `place`: turns numbered from 1 by `turn` (null first), then role and text; nulls of these become empty."""
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2**62))
    return _running(turns, block, [F.asc_nulls_first("turn"), "role", "text"], {"place": F.lit(1)}).drop("turn")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation, the empty one included: a key for its turns, the key without the last, and the last one's words.

    A key is made of sums of 128-bit digests of the turns with their places, so it can be added up in blocks.
    """
    digest = F.md5(F.concat_ws(":", "place", F.length("role"), "role", "text"))
    half = lambda start: F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(20,0)")
    placed = with_places(turns).select("conv_id", "place", digest.alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    summed = _running(placed.select("conv_id", "place", "words", half(1).alias("a"), half(17).alias("b")), F.floor(F.col("place") / BLOCK), ["place"],
                      {"sum_a": F.col("a"), "sum_b": F.col("b")})
    key = lambda depth, a, b: F.unhex(F.md5(F.concat_ws(":", depth, a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))))
    none = F.lit(0)
    return summed.select("conv_id", F.col("place").alias("depth"), key(F.col("place"), F.col("sum_a"), F.col("sum_b")).alias("key"),
                         key(F.col("place") - 1, F.col("sum_a") - F.col("a"), F.col("sum_b") - F.col("b")).alias("parent"), F.col("words").cast("long")).unionByName(
        conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), key(none, none, none).alias("key"),
                             F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words")))


def _hash_ids(ends: DataFrame) -> DataFrame:
    """Per `key`: SHA-256 of its `conv_id`s, ascending, joined by commas.  Ids are joined in blocks first, then hashed as they come."""
    chunks = ends.groupBy("key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if own == key:
                    digest.update(b"," + ids.encode())
                else:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    return chunks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(hash_runs, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of `turns` (`conv_id`, `turn`, `role`, `text`).

    A node is a sequence of turns that some conversation begins with, from the empty one on.  It is named
    by `conv_id`, the least of the conversations that begin so, and `depth`, its number of turns; its
    parent is named by `parent_conv_id` and the depth before.  `n_convs` counts the conversations that
    begin so, `n_children` and `n_leaves` the nodes right below it and the childless ones in its subtree.
    `saved_tokens` adds up over its subtree the words of each node's last turn that need not be kept again:
    one time less than conversations begin so.  `ends_sha256` hashes the ids of the conversations that end there.

    Turns come by `turn`, null first, then by role and text; null roles and texts are empty; a repeated
    row is a turn of its own.  Rows without a conversation are left out; without any conversation there is
    no node.  `conversations` may name, as `conv_id`, conversations that have no turns.  Other columns are not read.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    prefixes = written(_prefixes(turns, known.dropna().distinct()), "prefixes")
    merged = written(prefixes.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                                 F.count("*").alias("n_convs"), F.first("words").alias("words")), "merged")
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(merged.join(parents, "parent", "left").select("key", "conv_id", "depth", "parent_conv_id", "n_convs",
                                                                 ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "nodes")

    below = nodes.where("depth > 0")
    children = below.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("first_child"))
    siblings = with_next_time(below.select("conv_id", "depth", "parent_conv_id"), ["parent_conv_id", "depth"], "conv_id", "conv_id", "sibling", BLOCK)
    linked = nodes.join(children, ["conv_id", "depth"], "left").join(siblings.select("conv_id", "depth", "sibling"), ["conv_id", "depth"], "left")

    # The arc into a node of depth d has number 2 d, the arc out of it 2 d + 1.
    arc = lambda conv, number: F.struct(conv.alias("conv_id"), number.cast("long").alias("arc"))
    into, out = 2 * F.col("depth"), 2 * F.col("depth") + 1
    leaf = F.col("first_child").isNull()
    after_into = F.when(leaf, arc(F.col("conv_id"), out)).otherwise(arc(F.col("first_child"), into + 2))
    after_out = F.when(F.col("sibling").isNotNull(), arc(F.col("sibling"), into)).when(F.col("depth") > 0, arc(F.col("parent_conv_id"), out - 2))
    number = lambda value: F.lit(value).cast("long")
    arcs = linked.select(F.inline(F.array(
        F.struct(arc(F.col("conv_id"), into).alias("id"), after_into.alias("next"), leaf.cast("long").alias("leaves"), F.col("saved")),
        F.struct(arc(F.col("conv_id"), out).alias("id"), after_out.alias("next"), number(0).alias("leaves"), number(0).alias("saved")))))
    sign = F.when(F.col("id.arc") % 2 == 0, 1).otherwise(-1)
    totals = sums_to_end(arcs, ["leaves", "saved"]).groupBy("id.conv_id", F.floor(F.col("id.arc") / 2).alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    ends = _hash_ids(prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")))
    return (nodes.join(children, ["conv_id", "depth"], "left").join(totals, ["conv_id", "depth"]).join(ends, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", number(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ID)).alias("ends_sha256")))
