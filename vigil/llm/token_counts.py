"""Token counts of whole texts, by a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import slices_by_bytes
from vigil.llm.pieces import pieces

BATCH_CHARS = 1 << 16  # encoded in one call
KNOWN_PIECES = 500_000  # lengths held by a worker process
LONGEST_KNOWN = 100  # characters of a piece whose length is held


class TokenCounter:
    """Counts tokens; texts are cut at safe places, and pieces seen lately are not encoded again."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def _learn(self, new: set[str]) -> None:
        """Encode `new` pieces in batches of about equal size, and keep their lengths."""
        batch, held = [], 0
        for piece in new:
            batch.append(piece)
            held += len(piece)
            if held >= BATCH_CHARS:
                self._encode(batch)
                batch, held = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        self.known.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))))

    def counts(self, texts: list[str]) -> list[int]:
        cut = [pieces(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        self._learn(new)
        found = [sum(map(self.known.__getitem__, own)) for own in cut]
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                del self.known[piece]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        return found


@functools.lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a worker process."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    Begin, end and added special tokens are not put in; special strings inside a text count as
    the tokenizer's default has it.  A null text counts as empty.  Every row gives one row,
    null and repeated ids included; other columns are not read.  The tokenizer file is read on
    the driver and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json)
        for part in slices_by_bytes(batches, "text"):
            text = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pc.binary_length(text).cast(pa.int64()), pa.array(counter.counts(text.to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
