"""Centroid clustering of whole-number vectors, with a table of distances to fixed pivots.

The distances of every vector to a few pivots are computed once and stored.  In each round the
difference between a vector's and a centroid's distance to a pivot is a lower bound of the distance
between the two, so most centroids are ruled out without looking at the vector.  Those that remain
get exact distances in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import written

PIVOTS = 8


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, width)


def lengths_between(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each row to each of `others`."""
    return np.stack([np.sqrt(((rows - other) ** 2).sum(1)) for other in others], 1)


def nearest_centroids(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each row's nearest centroid (ties: the smaller), its squared distance, and how many distances that took."""
    least = np.zeros((len(rows), len(centroids)))
    for own, theirs in zip(to_pivots.T, lengths_between(centroids, pivots).T):
        np.maximum(least, np.abs(own[:, None] - theirs), out=least)
    # A root is rounded by less than this, so no bound lies above the true distance.
    least = np.maximum(least - 1e-9 * (1 + to_pivots.max(initial=0)), 0) ** 2
    order = np.argsort(least, 1, kind="stable")
    found = np.full(len(rows), len(centroids))
    distance = np.full(len(rows), np.iinfo(np.int64).max)
    looked_at = 0
    for turn in order.T:
        open_rows = np.flatnonzero(least[np.arange(len(rows)), turn] <= distance)
        if not len(open_rows):
            break
        looked_at += len(open_rows)
        asked = turn[open_rows]
        exact = ((rows[open_rows] - centroids[asked]) ** 2).sum(1)
        better = (exact < distance[open_rows]) | ((exact == distance[open_rows]) & (asked < found[open_rows]))
        found[open_rows[better]], distance[open_rows[better]] = asked[better], exact[better]
    return found, distance, looked_at


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Per vector: its id, `cluster`, `distance` (squared, to the centroid) and `centroid`.

    `vectors` holds arrays of whole numbers below 2**24, all of one length; rows with a null id or
    vector are left out, and no rows give none.  The first centroids are the `clusters` vectors whose
    ids have the least SHA-256 of `<seed>:<id>`; fewer vectors make fewer centroids.  Each round
    assigns every vector to its nearest centroid (ties: the smaller number) and moves each centroid to
    the mean of its vectors, rounded down; a centroid without vectors stays.  Rows that repeat an id
    count as vectors of their own.  Other columns are not read.

    Only centroids and their sums reach the driver: `clusters` times the length of a vector numbers.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).dropna()
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = np.array([r.vector for r in rows.orderBy(first, "vector").limit(max(clusters, PIVOTS)).collect()], np.int64)
    kind = rows.schema["id"].dataType.simpleString()
    if not len(chosen):
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"),
                           F.col("vector").alias("centroid")).limit(0)
    centroids, pivots, width = chosen[:clusters], chosen[:PIVOTS], chosen.shape[1]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = lengths_between(_matrix(batch.column("vector"), width), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lengths), pa.list_(pa.float64()))], ["id", "vector", "to_pivots"])

    table = written(rows.mapInArrow(measure, f"id {kind}, vector array<bigint>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column("vector"), width)
        to_pivots = np.asarray(batch.column("to_pivots").flatten()).reshape(len(own), -1)
        return own, *nearest_centroids(own, to_pivots, centroids, pivots)[:2]

    for _ in range(rounds):
        def add_up(batches: Iterable[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                own, found, _ = assigned(batch, centroids)
                np.add.at(sums, found, own)
                counts += np.bincount(found, minlength=len(centroids))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                             ["cluster", "n", "sums"])

        parts = table.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
        centroids = centroids.copy()
        for total in totals.collect():
            centroids[total.cluster] = [total[f"s{i}"] // total.n for i in range(width)]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = table.mapInArrow(assign, f"id {kind}, cluster int, distance bigint")
    places = rows.sparkSession.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return found.join(F.broadcast(places), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "centroid")
