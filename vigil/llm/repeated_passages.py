"""Removing passages that documents share, by content-defined chunks.

Chunks of `least_words` words begin where a gear rolling hash of the 16 bytes before a word is the
least among `NEIGHBOURS` word starts in a row, so the same passage is cut alike wherever it stands
and whatever was inserted before it.  A passage of `least_words` + 22 words holds a whole chunk,
wherever it begins.  Chunks are compared by digest; of equal chunks the first one stays, by document
id and position.  The others go, with the words around them that the first one has around it too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigil.llm.batches import slices_by_bytes
from vigil.llm.scratch import written

LEAST_WORDS = 20
GEAR = np.random.default_rng(16).integers(0, 2**32, 256, np.uint32)
NEIGHBOURS = 14
REACH = NEIGHBOURS + 8  # words from a passage's edge to its nearest chunk, at most: 16 bytes hold up to 8 words
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
IDEOGRAPH = np.arange(256) >= 0xE3  # first byte of characters from U+3000 on, each taken as a word


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words start, but for one at the very beginning."""
    return np.flatnonzero(SPACE[data[:-1]] & ~SPACE[data[1:]] | IDEOGRAPH[data[1:]]) + 1


def chunks(text: bytes, least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Byte ranges of a text's chunks; they may overlap."""
    data = np.frombuffer(text, np.uint8)
    starts = word_starts(data)
    if len(starts) <= least_words:
        return []
    gear = GEAR[data]
    for width in (1, 2, 4, 8):
        wider = gear.copy()
        wider[width:] += gear[:-width] << np.uint32(width)
        gear = wider
    value = gear[starts[:-least_words] - 1]
    rows = np.lib.stride_tricks.sliding_window_view(value, min(NEIGHBOURS, len(value)))
    begins = np.unique(rows.argmin(axis=1) + np.arange(len(rows)))
    return list(zip(starts[begins].tolist(), starts[begins + least_words].tolist()))


class Surroundings:
    """The words before and after places in a text."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.bounds = np.concatenate([[0], word_starts(np.frombuffer(text, np.uint8)), [len(text)]])

    def words(self, at: int, after: bool) -> bytes:
        """Digests, of 8 bytes each, of up to `REACH` words from `at` on outwards, without the blanks between them."""
        i = int(np.searchsorted(self.bounds, at))
        near = self.bounds[i:i + REACH + 1] if after else self.bounds[max(0, i - REACH):i + 1]
        own = [xxhash.xxh3_64_digest(self.text[a:b].rstrip()) for a, b in zip(near[:-1].tolist(), near[1:].tolist())]
        return b"".join(own if after else own[::-1])

    def edge(self, at: int, after: bool, words: bytes) -> int:
        """`at`, moved outwards over the words that are the same as `words`."""
        own, same = self.words(at, after), 0
        while same < min(len(own), len(words)) and own[same:same + 8] == words[same:same + 8]:
            same += 8
        i = int(np.searchsorted(self.bounds, at))
        return int(self.bounds[i + same // 8 if after else i - same // 8]) if same else at


def _chunk_table(docs: DataFrame, least_words: int) -> DataFrame:
    """A row for each chunk: digest in two halves, document id and print, and byte range."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", 2 << 20):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            found = [chunks(text, least_words) for text in texts]
            counts = [len(own) for own in found]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[a:b]) for text, own in zip(texts, found) for a, b in own), np.int64).reshape(-1, 2)
            ranges = np.array([edge for own in found for edge in own], np.int32).reshape(-1, 2)
            owner = pa.array(np.repeat(np.arange(len(texts)), counts))
            yield pa.RecordBatch.from_arrays([*(pa.array(half.copy()) for half in digests.T), part.column("id").take(owner), part.column("print").take(owner),
                                              pa.array(ranges[:, 0].copy()), pa.array(ranges[:, 1].copy())],
                                             ["digest", "digest2", "id", "print", "start", "end"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"digest bigint, digest2 bigint, id {kind}, print bigint, start int, end int")


def _edges(docs: DataFrame, least_words: int) -> DataFrame:
    """Begins and ends of stretches of chunks that are repeated: document id and print, `at`, `after` (whether it
    is an end), `least` (where a begin may move to), and the same place by the first copy, `first_id`,
    `first_print` and `first_at`.

    Digests have 128 bits: among n chunks, two different ones are taken for equal with a chance of n**2 / 2**129.
    """
    table = written(_chunk_table(docs, least_words), "chunks")
    # Written, so that the join may split the rows of a common chunk among tasks.
    first = written(table.groupBy("digest", "digest2").agg(F.min(F.struct("id", "start", "print")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "digest2", "first"), "first-copies")
    later = table.join(first, ["digest", "digest2"]).where(F.struct("id", "start", "print") != F.col("first"))
    # A chunk that overlaps its first copy, as in text of a short period, leaves that copy whole.
    same = (F.col("first.id") == F.col("id")) & (F.col("first.print") == F.col("print"))
    least = F.when(same, F.col("first.start") + F.col("end") - F.col("start")).otherwise(F.lit(0))
    later = (later.select("id", "print", F.greatest("start", least).alias("start"), "end", least.alias("least"), F.col("first.id").alias("first_id"),
                          F.col("first.print").alias("first_print"), (F.col("start") - F.col("first.start")).alias("shift")).where("start < end"))
    order = Window.partitionBy("id", "print").orderBy("start", "end")
    place = F.struct("end", "first_id", "first_print", "shift")
    later = (later.withColumn("before", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("far", F.max(place).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next", F.lead("start").over(order)))
    begin = F.struct(F.col("start").alias("at"), F.lit(False).alias("after"), "least", "first_id", "first_print",
                     (F.col("start") - F.col("shift")).alias("first_at"))
    end = F.struct(F.col("far.end").alias("at"), F.lit(True).alias("after"), F.lit(0).alias("least"), F.col("far.first_id").alias("first_id"),
                   F.col("far.first_print").alias("first_print"), (F.col("far.end") - F.col("far.shift")).alias("first_at"))
    edges = F.array_compact(F.array(F.when(F.col("before").isNull() | (F.col("before") < F.col("start")), begin),
                                    F.when(F.col("next").isNull() | (F.col("next") > F.col("far.end")), end)))
    return later.select("id", "print", F.explode(edges).alias("edge")).select("id", "print", "edge.*")


def _with_list(docs: DataFrame, lists: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All `docs`, with the column `__list` of `lists` by document id and print."""
    lists = lists.toDF("__id", "__print", "__list")
    return docs.join(lists, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__print")), "left")


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Edges of stretches that repeat an earlier passage: `id`, `print` (a hash of the text), and `edges`, each
    with the digests of the words that the first copy has beyond it.
    """
    edges = written(_edges(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print")).dropna(), least_words), "edges")
    place = ["first_id", "first_print", "first_at", "after"]
    asked = edges.groupBy("first_id", "first_print").agg(F.collect_set(F.struct("first_at", "after")))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, text_col):
            part = part.filter(part.column("__list").is_valid())
            texts, lists = part.column(text_col).cast(pa.binary()).to_pylist(), part.column("__list").to_pylist()
            owner, at, after, words = [], [], [], []
            for i, (text, own) in enumerate(zip(texts, lists)):
                near = Surroundings(text)
                for edge in own:
                    owner.append(i)
                    at.append(edge["first_at"])
                    after.append(edge["after"])
                    words.append(near.words(edge["first_at"], edge["after"]))
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("__id").take(owner), part.column("__print").take(owner), pa.array(at, pa.int32()),
                                              pa.array(after, pa.bool_()), pa.array(words, pa.binary())], [*place, "words"])

    kind = edges.schema["id"].dataType.simpleString()
    seen = _with_list(docs, asked, id_col, text_col).mapInArrow(look, f"first_id {kind}, first_print bigint, first_at int, after boolean, words binary")
    return (edges.join(seen.groupBy(*place).agg(F.min("words").alias("words")), place)
            .groupBy("id", "print").agg(F.collect_list(F.struct("at", "after", "least", "words")).alias("edges")))


def stretches(text: bytes, edges: list[dict]) -> list[dict[str, int]]:
    """Byte ranges between the `edges`, each moved outwards as far as the words are those of the first copy."""
    near = Surroundings(text)
    edges = sorted(edges, key=lambda own: own["at"])
    begins = [max(own["least"], near.edge(own["at"], False, own["words"])) for own in edges if not own["after"]]
    ends = [near.edge(own["at"], True, own["words"]) for own in edges if own["after"]]
    return [{"start": a, "end": b} for a, b in sorted(zip(begins, ends))]


def without_ranges(text: bytes, ranges: list[dict[str, int]]) -> bytes:
    """The text less the bytes of all `ranges`, which are sorted by start."""
    kept, at = [], 0
    for own in ranges:
        if own["start"] > at:
            kept.append(text[at:own["start"]])
        at = max(at, own["end"])
    return b"".join(kept) + text[at:]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` with repeated passages cut from the texts, and `removed_bytes` and `n_passages` (bytes and
    separate stretches cut) as last columns.

    All rows stay, with all their columns; a text that repeats nothing is unchanged.  Null texts
    and rows without an id stay as they are.  Rows that repeat an id are documents of their own unless
    their texts are equal too; then both are cut alike.
    """
    rows = _with_list(docs, repeated_stretches(docs, id_col, text_col, least_words), id_col, text_col)
    given = docs.columns
    names = [*given, "removed_bytes", "n_passages"]
    if len(set(names)) < len(names):
        raise ValueError("the documents have a column that this operator adds: removed_bytes or n_passages")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, text_col):
            text, edges = part.column(text_col), part.column("__list").to_pylist()
            if not any(edges):
                new, removed, passages = text, [0] * len(text), [0] * len(text)
            else:
                old = text.cast(pa.binary()).to_pylist()
                ranges = [stretches(a, own) if own else None for a, own in zip(old, edges)]
                cut = [without_ranges(a, own) if own else a for a, own in zip(old, ranges)]
                new = pa.array(cut, pa.binary()).cast(text.type)
                removed = [len(a) - len(b) if own else 0 for a, b, own in zip(old, cut, ranges)]
                passages = [sum(i == 0 or r["start"] > max(x["end"] for x in own[:i]) for i, r in enumerate(own)) if own else 0 for own in ranges]
            columns = [new if name == text_col else part.column(name) for name in given]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64()), pa.array(passages, pa.int64())], names)

    schema = StructType([*docs.schema.fields, StructField("removed_bytes", LongType()), StructField("n_passages", LongType())])
    return rows.mapInArrow(cut, schema)
