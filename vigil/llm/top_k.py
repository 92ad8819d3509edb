"""Exact search for the vectors with the largest inner products, by a table of distances to pivots.

Distances to many pivots are computed once for every vector.  For a query and a candidate they
give a lower bound of the distance between the two, so an upper bound of their inner product.
Candidates come by falling length, so high bounds come first; those whose bound doesn't reach the
k-th best product found so far are passed over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 16
QUERIES = 1024  # queries that a task holds while candidates pass by
CANDIDATES = 1 << 16  # candidates that pass by one group of queries in one task
STRIP = 64  # queries that are compared with a batch at a time
BLOCK = 2048  # candidates in that batch


def whole_components(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x), null where a vector has none or a null or non-finite one."""
    good = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(good, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _with_distances(vectors: DataFrame, pivots: list[list[int]]) -> DataFrame:
    """Add `squares` (the squared length) and `distances` (to the pivots) to `id`, `vector` and `is_query`."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vector").to_pylist()
                width = max(map(len, [*own, *pivots]))
                x, p = _matrix(own, width).astype(float), _matrix(pivots, width).astype(float)
                squares = (x * x).sum(1)
                distances = np.sqrt(np.maximum(squares[:, None] + (p * p).sum(1) - 2 * x @ p.T, 0)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(squares), pa.array(list(distances), pa.list_(pa.float32()))], [*batch.schema.names, "squares", "distances"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"id {kind}, vector array<bigint>, is_query boolean, squares double, distances array<float>")


class Best:
    """The `k` best candidates found so far for each of a group of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.squares, self.distances, self.k = ids, vectors, squares, distances, k
        self.found = [(np.zeros(0, ids.dtype), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)  # the product that a further candidate must reach
        self.evaluated = 0

    def look_at(self, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, distances: np.ndarray) -> None:
        """Take in the candidates whose bound reaches the k-th best product."""
        # Products below 2**53 are exact in double precision, and much faster there.
        exact = float if np.sqrt(self.squares.max() * squares.max()) < 2**53 else np.int64
        candidates = vectors.T.astype(exact)
        # Distances are rounded to 32 bits: give the bounds more room than that takes.
        room = np.float32(1e-5 * (1 + np.sqrt(max(self.squares.max(), squares.max()))))
        for start in range(0, len(self.ids), STRIP):
            strip = slice(start, start + STRIP)
            apart = np.zeros((len(self.ids[strip]), len(ids)), np.float32)
            for own, theirs in zip(self.distances[strip].T, distances.T):
                np.maximum(apart, np.abs(own[:, None] - theirs), out=apart)
            bounds = (self.squares[strip, None] + squares - np.square(np.maximum(apart - room, 0), dtype=float)) / 2 + 0.5
            open_pairs = (bounds >= self.least[strip, None]) & (ids != self.ids[strip, None])
            rows = np.flatnonzero(open_pairs.any(1))
            columns = np.flatnonzero(open_pairs.any(0))
            self.evaluated += len(rows) * len(columns)
            products = self.vectors[strip][rows].astype(exact) @ candidates[:, columns]
            reached = open_pairs[np.ix_(rows, columns)] & (products >= self.least[strip][rows, None])
            for i in np.flatnonzero(reached.any(1)):
                query, hits = start + rows[i], np.flatnonzero(reached[i])
                own_ids = np.append(self.found[query][0], ids[columns[hits]])
                scores = np.append(self.found[query][1], products[i, hits].astype(np.int64))
                best = np.lexsort((own_ids, -scores))[:self.k]
                self.found[query] = own_ids[best], scores[best]
                if len(best) == self.k:
                    self.least[query] = scores[best[-1]]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The `k` rows with the largest inner product for each query row, itself left out.

    `vectors` holds arrays of whole numbers below 2**24; rows with a null id or vector take no part.
    Returns `query_id`, `rank` from 1, the row's id and `score`; ties go to the lesser id; fewer than
    k rows give as many results.  Ids must not repeat.  A task holds QUERIES queries while about
    CANDIDATES rows pass by, and gives at most k rows for a query.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).dropna()
    pivots = [row.vector for row in rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()]
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    row_parts, query_parts, width = sizes["rows"] // CANDIDATES + 1, sizes["queries"] // QUERIES + 1, sizes["width"]
    table = _with_distances(rows, pivots or [[0]])
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    columns = ["id", "vector", "squares", "distances"]
    cells = (table.select(*columns, F.lit(False).alias("asks"), part(row_parts).alias("i"), every(query_parts).alias("j"))
             .unionByName(table.where("is_query").select(*columns, F.lit(True).alias("asks"), every(row_parts).alias("i"), part(query_parts).alias("j"))))
    ids = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, best = None, [], None

        def result(best: Best | None, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            if best is not None:
                yield pa.RecordBatch.from_arrays([
                    pa.array([own for own, (found, _) in zip(best.ids, best.found) for _ in found], kind),
                    pa.array([other for found, _ in best.found for other in found], kind),
                    pa.array([score for _, scores in best.found for score in scores], pa.int64())], ["query_id", "id", "score"])

        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("i", "j", "asks")], 1)
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *changes], [*changes, len(keys)]):
                if cell != tuple(keys[start, :2]):
                    yield from result(best, batch.schema.field("id").type)
                    cell, asked, best = tuple(keys[start, :2]), [], None
                for first in range(start, stop, BLOCK):
                    own = batch.slice(first, min(BLOCK, stop - first))
                    block = (np.array(own.column("id").to_pylist()), _matrix(own.column("vector").to_pylist(), width), own.column("squares").to_numpy(),
                             np.array(own.column("distances").to_pylist(), np.float32))
                    if keys[start, 2]:
                        asked.append(block)
                        continue
                    if best is None and asked:
                        best = Best(*map(np.concatenate, zip(*asked)), k)
                    if best is not None:
                        best.look_at(*block)
        if best is not None:
            yield from result(best, batch.schema.field("id").type)

    dealt = cells.repartition("i", "j").sortWithinPartitions("i", "j", F.desc("asks"), F.desc("squares"))
    found = dealt.mapInArrow(search, f"query_id {ids}, id {ids}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
