"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

Every run of `window` consecutive words of a benchmark item is one pattern.  The search looks at
one block of the text at a time: a shift table says how far the next possible occurrence is away,
and where it is here, the block selects the patterns to compare directly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import slices_by_bytes

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20  # benchmark text that one pass searches for
# Words are runs of digits, ASCII letters (in lower case) and all other characters beyond ASCII.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_text(text: bytes) -> bytes:
    """The words of a UTF-8 text, a blank before and after each; one blank if it has none."""
    words = text.translate(TO_WORDS).split()
    return b" " + b" ".join(words) + b" " if words else b" "


class WuManber:
    """Searches for patterns of at least `least` bytes."""

    def __init__(self, patterns: dict[bytes, list[int]], least: int):
        self.patterns, self.least = patterns, least
        self.width = min(8, max(1, least // 4))
        self.skip = least - self.width + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for at in range(self.skip):
                block = pattern[at:at + self.width]
                self.shift[block] = min(self.skip - 1 - at, self.shift.get(block, self.skip))
            self.buckets.setdefault(block, []).append(pattern)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence, by start."""
        shift, skip, width = self.shift.get, self.skip, self.width
        at, last = skip - 1, len(text) - width
        while at <= last:
            step = shift(text[at:at + width], skip)
            if step:
                at += step
                continue
            start = at - skip + 1
            for pattern in self.buckets[text[at:at + width]]:
                if text.startswith(pattern, start):
                    yield start, pattern
            at += 1


class Matcher:
    """Finds the windows of benchmark items; items are (id or None, text)."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.names = [name for name, _ in items]
        by_size: dict[int, dict[bytes, list[int]]] = {}
        for number, (_, text) in enumerate(items):
            words = word_text(text.encode()).split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                pattern = b" " + b" ".join(words[i:i + window]) + b" "
                owners = by_size.setdefault(len(pattern).bit_length(), {}).setdefault(pattern, [])
                if number not in owners[-1:]:
                    owners.append(number)
        # Short patterns allow short shifts only, so each class of sizes is searched for by itself.
        self.searches = [WuManber(patterns, min(map(len, patterns))) for patterns in by_size.values()]

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, word ranges covered by occurrences, and ids of the items they are from."""
        words, ranges, found = word_text(text), [], set()
        for search in self.searches:
            seen = word = 0
            for start, pattern in search.occurrences(words):
                word += words.count(b" ", seen, start)
                seen = start
                end = word + pattern.count(b" ") - 1
                if ranges and ranges[-1][0] <= word <= ranges[-1][1]:
                    ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
                else:
                    ranges.append((word, end))
                found.update(search.patterns[pattern])
        return words.count(b" ") - 1, ranges, sorted({self.names[i] for i in found} - {None})


@functools.lru_cache(maxsize=1)
def matcher(items: tuple[tuple[str | None, str], ...], window: int) -> Matcher:
    """One set of tables for all tasks of a worker process."""
    return Matcher(items, window)


def _covered(ranges: Column) -> Column:
    """Number of words in the union of sorted ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(ranges, start, lambda seen, r: F.struct(
        (seen["n"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(r["start"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], r["end"]).alias("end")), lambda seen: seen["n"])


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of `docs`: id, `n_words`, `ranges` (start and end of covered words), `n_hit` (words in
    them) and `items` (ids of the items found, as sorted text).

    An item of fewer than `window` words, but not none, is looked for as a whole.  Null texts have
    no words; a null item id is not listed, though its text counts; items that repeat are one.
    Benchmark texts reach the tasks in blocks of about `block_bytes`: a larger benchmark takes more
    passes over the documents, whose results are brought together per document.  Then rows equal
    in id and text are searched for once and still all returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    texts = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)))

    def search(block: tuple[tuple[str | None, str], ...]) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = matcher(block, window)
            for part in slices_by_bytes(batches, "text"):
                found = [tables.find(text or b"") for text in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("text_key"),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in ranges] for _, ranges, _ in found],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([names for _, _, names in found], pa.list_(pa.string()))],
                    ["id", "text_key", "n_words", "ranges", "items"])

        return rows.withColumn("text_key", F.xxhash64("text") if n_blocks > 1 else F.lit(0).cast("long")).mapInArrow(
            find, f"id {kind}, text_key bigint, n_words bigint, ranges array<struct<start bigint, end bigint>>, items array<string>")

    found = None
    for number in range(n_blocks):
        block = texts.where(F.col("block") == number).select("item", "text").distinct().collect() if total else []
        part = search(tuple(sorted(((r.item, r.text) for r in block), key=repr)))
        found = part if found is None else found.unionByName(part)
    if n_blocks > 1:
        found = (found.groupBy("id", "text_key", "n_words")
                 .agg(F.flatten(F.collect_list("ranges")).alias("ranges"), F.flatten(F.collect_list("items")).alias("items"),
                      (F.count("*") / n_blocks).cast("int").alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    ranges = F.array_sort("ranges")
    return found.select(F.col("id").alias(id_col), "n_words", ranges.alias("ranges"), _covered(ranges).alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when a twentieth of its words, at least one, is benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
