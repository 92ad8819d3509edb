"""Byte-level BPE over whole texts: encoding by merge ranks, and decoding.

Each match of the split pattern is encoded by itself.  A segment tree over its byte positions
holds the leftmost pair of least rank; a merge updates the tree at the two neighbouring pairs
and at the pair that went, so a match of n bytes takes O(n log n) even without white space.
Matches seen lately are not encoded again, and new ones of like length are merged together.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import slices_by_bytes
from vigil.llm.pieces import pieces

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62
MATCHES_AT_ONCE = 4096
KNOWN_PIECES = 300_000  # ids held by a worker process
LONGEST_KNOWN = 100  # characters of a piece whose ids are held


class MergeTable:
    """Ranks of token pairs, for looking up many pairs at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {ranks[token[:cut]] * self.width + ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NO_PAIR where they never merge."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)


def merge_all(matches: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of each match (at most 2**20 bytes): the leftmost pair of least rank is merged until none is left.

    All matches take their next merge together; each row of `tree` is the segment tree of one.
    """
    sizes = np.fromiter(map(len, matches), np.int64, len(matches))
    bits = max(1, int(sizes.max() - 1).bit_length())
    leaves, rows = 1 << bits, np.arange(len(matches))
    token = np.full((len(matches), leaves + 1), -1, np.int64)  # the last column stands for the end
    token[:, :leaves][np.arange(leaves) < sizes[:, None]] = table.bytes[np.frombuffer(b"".join(matches), np.uint8)]
    after = np.tile(np.arange(1, leaves + 2), (len(matches), 1))
    before = np.tile(np.arange(-1, leaves), (len(matches), 1))
    after[rows, sizes - 1] = leaves
    # Leaf i: rank of the pair that starts at byte i, then i itself, so that of equal ranks the leftmost is least.
    tree = np.full((len(matches), 2 * leaves), NO_PAIR, np.int64)
    pairs = table.rank(token[:, :leaves - 1], token[:, 1:leaves])
    pairs[token[:, 1:leaves] < 0] = NO_PAIR
    tree[:, leaves:-1] = np.where(pairs < NO_PAIR, pairs << bits | np.arange(leaves - 1), NO_PAIR)
    for level in range(bits - 1, -1, -1):
        low = 1 << level
        tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])

    def put(rows: np.ndarray, i: np.ndarray, value: np.ndarray) -> None:
        node = leaves + i
        tree[rows, node] = value
        for _ in range(bits):
            value = np.minimum(value, tree[rows, node ^ 1])
            node >>= 1
            tree[rows, node] = value

    def pair(rows: np.ndarray, i: np.ndarray) -> np.ndarray:
        right = token[rows, after[rows, i]]
        rank = table.rank(token[rows, i], right)
        return np.where((right >= 0) & (rank < NO_PAIR), rank << bits | i, NO_PAIR)

    while len(rows := rows[tree[rows, 1] < NO_PAIR]):
        least = tree[rows, 1]
        i = least & (leaves - 1)
        gone = after[rows, i]
        end = after[rows, gone]
        token[rows, i], token[rows, gone] = least >> bits, -1
        after[rows, i], before[rows, end] = end, i
        put(rows, gone, np.full(len(rows), NO_PAIR))
        put(rows, i, pair(rows, i))
        inner = i > 0
        left = before[rows[inner], i[inner]]
        put(rows[inner], left, pair(rows[inner], left))
    live = token[:, :leaves] >= 0
    ids, ends = token[:, :leaves][live].astype("<u4").tobytes(), (4 * live.sum(1).cumsum()).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


class ByteBpe:
    """Encodes and decodes texts; ids are held as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_lines: bytes):
        import regex

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.table = MergeTable(self.ranks)
        self.matches = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        """Add the ids of `new` pieces, and of their matches, to what is known."""
        cut = {piece: self.matches(piece) for piece in new}
        matches = sorted(set().union(*cut.values()).difference(self.known), key=len)
        for start in range(0, len(matches), MATCHES_AT_ONCE):
            self._encode(matches[start:start + MATCHES_AT_ONCE])
        self.known.update((piece, b"".join(map(self.known.__getitem__, own))) for piece, own in cut.items() if len(own) != 1)

    def _encode(self, matches: list[str]) -> None:
        """Encode matches, those of like length together."""
        by_size: dict[int, list[str]] = {}
        for match in matches:
            rank = self.ranks.get(match.encode())
            if rank is None:
                by_size.setdefault((len(match.encode()) - 1).bit_length(), []).append(match)
            else:
                self.known[match] = struct.pack("<I", rank)
        for alike in by_size.values():
            self.known.update(zip(alike, merge_all([match.encode() for match in alike], self.table)))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [pieces(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        self._learn(new)
        found = [b"".join(map(self.known.__getitem__, own)) for own in cut]
        for piece in [piece for piece in new if len(piece) > LONGEST_KNOWN]:
            del self.known[piece]
        return found

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def byte_bpe(rank_lines: bytes) -> ByteBpe:
    """One encoder for all tasks of a worker process."""
    return ByteBpe(rank_lines)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """Per row of `docs`: its id, `n_tokens` and `token_ids` (little-endian unsigned 32-bit
    integers in a binary) of the whole text, without special tokens.

    With `decode`, `decoded` holds the bytes that the ids stand for, read back from the ids.
    A null text is encoded as an empty one.  Every row gives one row, null and repeated ids
    included; other columns are not read.  The rank file is read on the driver and travels
    with the tasks.
    """
    with open(rank_file, "rb") as file:
        rank_lines = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["id", "n_tokens", "token_ids", *["decoded"] * decode]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines)
        for part in slices_by_bytes(batches, "text"):
            ids = bpe.encode(part.column("text").to_pylist())
            columns = [part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(bpe.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, token_ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The texts of `token_ids` as `encode_texts` gives them: id and `text`; null ids give a null text.

    Bytes that are no UTF-8, as a cut token row may have at its ends, become replacement characters.
    """
    with open(rank_file, "rb") as file:
        rank_lines = file.read()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("token_ids"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines)
        for part in slices_by_bytes(batches, "token_ids"):
            texts = [None if ids is None else bpe.decode(ids).decode(errors="replace") for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)
