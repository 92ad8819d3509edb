"""Sharding, fixity audit and vector search against plain versions of themselves."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import shards
from vigil.llm.fixity import build_tree, compare_trees
from vigil.llm.top_k import Best, top_inner_products, whole_components


def test_shards_are_even_and_numbered_and_grow_by_few_moves(spark, tmp_path):
    records = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 8).alias("size")).withColumn("virtual_slot", shards.virtual_slot(F.col("id"), 512))
    sizes, folder = shards.slot_sizes(records, 512), str(tmp_path / "maps")
    shards.save_map(shards.edit_map(sizes, 6), folder)
    placed = shards.place_records(records, shards.load_map(spark, folder), ["id"]).collect()
    held = {n: [row for row in placed if row.shard == n] for n in range(6)}
    assert len(placed) == 3000 and all(sorted(row.slot for row in own) == list(range(len(own))) for own in held.values())
    total = [sum(row["size"] for row in own) for own in held.values()]
    assert max(total) - min(total) < 0.01 * sum(total)
    shards.save_map(shards.edit_map(sizes, 7, shards.load_map(spark, folder)), folder)
    old, new = ({row.virtual_slot: row.shard for row in shards.load_map(spark, folder, version).collect()} for version in (1, 2))
    assert len(new) == 512 and set(new.values()) == set(range(7))
    assert sum(old[slot] != new[slot] for slot in old) < 512 / 4


def test_fixity_audit_finds_every_fault(spark):
    rows = [(f"f{i % 3}", 70_000 * i, f"page {i}") for i in range(200)] + [(None, 5, None), ("f0", None, "x"), ("f0", None, "x"), ("f1", 70_000, "again")]
    replica = [row for i, row in enumerate(rows) if i != 7]
    replica[20] = (*replica[20][:2], "changed")
    replica.append(("new", 1, ""))
    schema = "file string, offset bigint, content string"
    trees = [build_tree(spark.createDataFrame(own, schema), "file", "offset", ["content"], "test") for own in (rows, replica, rows[::-1])]
    assert compare_trees(trees[0], trees[2]).count() == 0
    found = {(row.file, row.offset, row.finding) for row in compare_trees(trees[0], trees[1]).collect()}
    assert found == {(*rows[7][:2], "missing"), (*replica[20][:2], "altered"), ("new", 1, "extra")}


def test_top_products_equal_all_pairs(spark):
    rng = random.Random(8)
    vectors = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [None, [], [1.0, None], [math.nan] * 8, [math.inf] * 8, [0.0] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = top_inner_products(table.select("vec_id", whole_components(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0)
    good = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for query in (i for i in good if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[query], good[i])), i) for i in good if i != query)[:20]
        want.update((query, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert {tuple(row) for row in found.collect()} == want


def test_few_candidates_are_evaluated_once_good_ones_are_known():
    rng = np.random.default_rng(7)
    centres = rng.integers(-900, 900, (40, 16))
    vectors = np.repeat(centres, 100, 0) + rng.integers(-20, 20, (4000, 16))
    squares, distances = (vectors ** 2).sum(1).astype(float), np.stack([np.sqrt(((vectors - centre) ** 2).sum(1)) for centre in centres[:16]], 1).astype(np.float32)
    own = slice(0, 4000, 400)
    best = Best(np.arange(4000)[own], vectors[own], squares[own], distances[own], 5)
    order = np.argsort(-squares)
    for some in np.split(order, 40):
        best.look_at(some, vectors[some], squares[some], distances[some])
    for query, (ids, scores) in zip(range(0, 4000, 400), best.found):
        products = vectors @ vectors[query]
        want = sorted((-products[i], i) for i in range(4000) if i != query)[:5]
        assert [(-score, i) for i, score in zip(ids, scores)] == want
    assert best.evaluated < 0.5 * 10 * 4000
