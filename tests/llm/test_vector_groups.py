"""Clusters and near-duplicate groups of vectors against plain versions of themselves."""

import hashlib
import math
import random

import numpy as np

from vigil.llm import near_vectors as tiles
from vigil.llm.centroid_clusters import cluster_vectors, lengths_between, nearest_centroids
from vigil.llm.near_vectors import linked_pairs, near_vectors, unit_vectors


def plain_clusters(rows, clusters, rounds):
    rows = sorted(rows, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in rows[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(xs) // len(xs) for xs in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    return sorted((own, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for own, v in rows)


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-9, 9) for _ in range(3)]) for i in range(400)]
    rows += [(1000 + i, [5, -5, 5]) for i in range(60)] + [(7, rows[7][1])]
    table = spark.createDataFrame([(*row, "x") for row in [*rows, (2000, None), (None, [1, 2, 3])]], "vec_id bigint, vector array<bigint>, cluster string")
    for clusters in (1, 5):
        found = sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in cluster_vectors(table, clusters).collect())
        assert found == plain_clusters(rows, clusters, 3)
    few = cluster_vectors(table.where("vec_id < 3"), 5).collect()
    assert sorted(r.vec_id for r in few) == [0, 1, 2] and all(r.distance == 0 for r in few)
    assert cluster_vectors(table.limit(0)).collect() == []


def test_pivots_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (50, 8))
    rows = (centroids[rng.integers(0, 50, 2000)] + rng.integers(-40, 40, (2000, 8)))
    found, distance, looked_at = nearest_centroids(rows, lengths_between(rows, centroids[:8]), centroids, centroids[:8])
    every = ((rows[:, None] - centroids) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert looked_at < 0.1 * every.size


def plain_links(rows, threshold):
    good = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    near = {i: {j for j, (other, w, group) in enumerate(rows) if i != j and own is not None and other is not None and label is not None and label == group
                and good(v) and good(w) and len(v) == len(w) and cosine(v, w) >= threshold} for i, (own, v, label) in enumerate(rows)}
    found = []
    for i, (own, _, _) in enumerate(rows):
        reached, fresh = {i}, {i}
        while fresh:
            fresh = set().union(*(near[j] for j in fresh)) - reached
            reached |= fresh
        found.append((own, len(near[i]), min((rows[j][0] for j in reached), default=None) if own is not None else None))
    return sorted(found, key=str)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        centre = [rng.gauss(0, 1) for _ in range(6)]
        rows += [(1000 - 5 * i - j, [x + rng.gauss(0, 0.2) for x in centre], i % 3) for j in range(4)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(25)] + [(2000, rows[0][1], 0), (2001, rows[0][1], 1)]
    odd = [None, [], [0.0] * 6, [1.0, None], [math.nan] * 6, [math.inf] * 6, [1.0, 1.0], [1e-30] * 6, [1e30] * 6]
    rows += [(3000 + i, v, 0) for i, v in enumerate(odd)] + [(4000, rows[0][1], None), (4001, rows[0][1], None), (None, rows[0][1], 0)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, label int, n_links int")
    want = plain_links(rows, 0.93)
    assert sum(links > 0 for _, links, _ in want) > 60
    for tile_rows in (8192, 16):
        monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
        assert sorted((tuple(r) for r in near_vectors(table).collect()), key=str) == want
    assert near_vectors(table.limit(0)).collect() == []


def test_few_pairs_need_double_precision():
    rng = np.random.default_rng(2)
    rows = unit_vectors(np.repeat(rng.normal(size=(40, 64)), 10, 0) + rng.normal(size=(400, 64)) * 0.27)
    links, again = linked_pairs(rows, rows, 0.93)
    assert (links == (rows @ rows.T >= 0.93)).all()
    assert 0 < again < 0.05 * links.size
