"""Near-duplicate vectors by tiles of 8-bit products.

Vectors of a group are dealt into tiles that meet in pairs.  Each vector is scaled to length one and
rounded to 8-bit numbers; what rounding took from it is measured, so the product of two rounded
vectors gives their cosine within known bounds.  Pairs whose bounds hold the threshold are computed
again in double precision; for the others the bounds decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.scratch import written

TILE_ROWS = 8192
STRIP_ROWS = 256  # rows of a tile multiplied with the other tile at a time


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length one; no row may be zero."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def rounded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers of each row, the size of one step, and the length of what rounding took away."""
    step = np.abs(units).max(1) / 127
    small = np.rint(units / step[:, None]).astype(np.int8)
    lost = units - small * step[:, None]
    return small, step, np.sqrt((lost * lost).sum(1)) + 1e-12


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """Which rows of `left` and `right` (of length one) have a cosine of `threshold` or more, and how many pairs were computed again."""
    (a, a_step, a_lost), (b, b_step, b_lost) = rounded(left), rounded(right)
    # Sums of 8-bit products are whole numbers, exact in 32-bit floats up to 2**24.
    exact = np.float32 if left.shape[1] * 127 * 127 < 2**24 else np.float64
    b = b.astype(exact).T
    links, again = np.empty((len(left), len(right)), bool), 0
    for start in range(0, len(left), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        about = (a[strip].astype(exact) @ b).astype(float) * a_step[strip, None] * b_step
        room = a_lost[strip, None] + b_lost + a_lost[strip, None] * b_lost
        sure = about - room >= threshold
        i, j = np.nonzero(~sure & (about + room >= threshold))
        for some in range(0, len(i), 1 << 16):
            own, other = i[some:some + (1 << 16)], j[some:some + (1 << 16)]
            sure[own, other] = np.einsum("ij,ij->i", left[start + own], right[other]) >= threshold
        links[strip], again = sure, again + len(i)
    return links, again


def first_of_each(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of `links`: the first row that it is connected with, or -1 if it has no link."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for first in np.flatnonzero(links.any(1)):
        reached = np.array([first]) if rows[first] < 0 else np.array([], int)
        while len(reached):
            rows[reached] = first
            across = np.flatnonzero(links[reached].any(0) & (columns < 0))
            columns[across] = first
            reached = np.flatnonzero(links[:, across].any(1) & (rows < 0))
    return rows, columns


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Per row: its id, `n_links` (other rows of its group with a cosine of `threshold` or more) and `component_id`.

    The component is the least id reachable by links.  Rows with a null id or group, and vectors that
    are null, empty, zero or hold a null or non-finite component, are linked with nothing: no links,
    and their own id.  Vectors of different lengths are not compared.  Equal vectors of a group are
    compared once, so copies cost no more than their rows; rows that repeat an id count as rows of
    their own.  Other columns are not read.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    good = finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull() & F.col(group_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), vector.alias("vector"), good.alias("good"))
    rows = rows.select("id", "group", "vector", F.when(F.col("good"), F.md5(F.to_json(F.struct("group", "vector")))).alias("key"))
    kinds = written(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("group").alias("group"), F.first("vector").alias("vector"))
        .select(F.struct("least", "key").alias("node"), "copies", "group", F.size("vector").alias("width"), "vector"), "vectors")

    # Part p of a group meets part q in the cell (least, greatest) of the two.
    parts = kinds.groupBy("group", "width").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    dealt = kinds.join(parts, ["group", "width"]).withColumn("part", F.pmod(F.xxhash64("node.key"), "parts").cast("int"))
    cells = dealt.select("group", "width", "node", "copies", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "group", "width", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "copies", "vector")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        width, i, j = (cell.column(name)[0].as_py() for name in ("width", "i", "j"))
        sides = [cell.filter(pc.equal(cell.column("part"), part)) for part in sorted({i, j})]
        units = [unit_vectors(np.asarray(pc.list_flatten(side.column("vector")), float).reshape(-1, width)) for side in sides if len(side)]
        if len(units) < len(sides):
            return cell.select(["node"]).slice(0, 0).append_column("n", pa.array([], pa.int64())).append_column("first", cell.column("node").slice(0, 0))
        links, _ = linked_pairs(units[0], units[-1], threshold)
        if i == j:
            np.fill_diagonal(links, True)
        firsts = first_of_each(links)
        if i == j:
            np.fill_diagonal(links, False)
        counts = [links @ sides[-1].column("copies").to_numpy(), sides[0].column("copies").to_numpy() @ links]
        found = []
        for side, n, first in list(zip(sides, counts, firsts)):
            linked = np.flatnonzero(n)
            found.append(pa.table({"node": side.column("node").take(linked), "n": n[linked], "first": sides[0].column("node").take(first[linked])}))
        return pa.concat_tables(found)

    node = kinds.schema["node"].dataType.simpleString()
    found = written(cells.groupBy("group", "width", "i", "j").applyInArrow(compare, f"node {node}, n bigint, first {node}"), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    known = (kinds.select("node", "copies").join(counts, "node", "left").join(components.withColumnRenamed("id", "node"), "node", "left")
             .select("node.key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component.least", "node.least").alias("component_id")))
    return rows.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
