"""Running sums along linked lists that are spread over many tasks.

First every batch of rows follows its own links as far as they lead inside the batch; only rows that
a link from outside reaches stay in the list.  That is repeated while it at least halves the list.
What is left doubles its links in turn: each row takes over the sums and the link of the row that it
points to, so the number of turns grows with the logarithm of the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import written


def _follow_inside(links: DataFrame, sums: list[str]) -> DataFrame:
    """Each row with its link led to the first row outside its batch, sums added up on the way, and whether the list still needs it."""
    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(zip(*(batch.column("id").field(i).to_pylist() for i in range(2))))
            target = batch.column("next")
            nexts = [key if there else None for key, there in zip(zip(*(target.field(i).to_pylist() for i in range(2))), target.is_valid().to_pylist())]
            place = {key: i for i, key in enumerate(ids)}
            inside = [place.get(key, -1) for key in nexts]
            heads = set(range(len(ids))) - set(inside)
            values = [batch.column(name).to_pylist() for name in sums]
            for head in heads:
                chain = [head]
                while inside[chain[-1]] >= 0:
                    chain.append(inside[chain[-1]])
                end = nexts[chain[-1]]
                for own, following in zip(chain[-2::-1], chain[:0:-1]):
                    nexts[own] = end
                    for value in values:
                        value[own] += value[following]
            fields = [pa.array([None if key is None else key[i] for key in nexts], target.type.field(i).type) for i in range(2)]
            led = pa.StructArray.from_arrays(fields, fields=list(target.type), mask=pa.array([key is None for key in nexts]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), led, *(pa.array(value, pa.int64()) for value in values),
                                              pa.array([i in heads for i in range(len(ids))])], ["id", "next", *sums, "head"])

    kind = links.schema["id"].dataType.simpleString()
    return links.mapInArrow(follow, f"id {kind}, next {kind}, {', '.join(f'{name} bigint' for name in sums)}, head boolean")


def _take_over(rows: DataFrame, ahead: DataFrame, sums: list[str]) -> DataFrame:
    """Rows with the link and the sums of the row that they point to added."""
    ahead = ahead.select(F.col("id").alias("next"), F.col("next").alias("after"), *[F.col(name).alias(f"{name}_ahead") for name in sums])
    return rows.join(ahead, "next", "left").select(
        "id", F.col("after").alias("next"), *[(F.col(name) + F.coalesce(f"{name}_ahead", F.lit(0))).alias(name) for name in sums])


def sums_to_end(links: DataFrame, sums: list[str]) -> DataFrame:
    """Per row of `links`: its id and the totals of `sums` from it to the end of its list.

    `links` has `id` (a struct of two numbers, none repeated), `next` (the id of the following row,
    null at an end) and whole numbers, none null, to add up.  Every row is followed by one row at most
    and follows one at most, and no list is a ring.  Rows whose ids lie close together should mostly
    be neighbours in the list: then nearly all links are followed inside a batch.
    """
    levels, size = [], None
    while True:
        level = written(_follow_inside(links.repartitionByRange("id").sortWithinPartitions("id"), sums), "chains")
        levels.append(level)
        links = level.where("head").drop("head")
        before, size = size, links.count()
        if size <= 1 or (before is not None and 2 * size > before):
            break
    while not links.where("next IS NOT NULL").isEmpty():
        links = written(_take_over(links, links, sums), "jumps")
    for level in reversed(levels):
        links = written(_take_over(level.drop("head"), links, sums), "ranked")
    return links.drop("next")
