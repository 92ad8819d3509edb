"""Near-duplicate documents by sketches of their word shingles.

Each set of shingles gets a sketch by rounds of hashed bins: a round throws every shingle into one
bin of the sketch, a bin keeps the least hash of the first round that reaches it, and later rounds
aim at one bin each, so that every coordinate fills.  Two sketches agree in a coordinate with a
chance equal to the similarity of the sets, and the agreement is concentrated like that of
independent hashes.  Documents that agree in a whole band are candidates; every link is confirmed
on the full sets of shingles.

With 56 bands of 8 coordinates, a pair at similarity 0.8 misses every band with a chance of about
3 in 100,000, and a pair at 0.85 with one of 3 in 100 million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import slices_by_bytes
from vigil.llm.components import connected_components
from vigil.llm.scratch import written

BANDS, BAND_SIZE = 56, 8
CELL_DOCS = 256  # documents held while others are compared with them
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
EMPTY = np.uint64(2**64 - 1)


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").translate(LOWER).split()


def shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of `size` words; a text of fewer words is one run."""
    own = words(text)
    return set(zip(*(own[i:] for i in range(size)))) if len(own) >= size else {tuple(own)} if own else set()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of a text's shingles, in order."""
    own = words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    if 0 < len(own) < size:
        hashes = np.concatenate([hashes, np.zeros(size - len(own), np.uint64)])
    runs = max(0, len(hashes) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(size):
        mixed = _mix(mixed + hashes[i:i + runs] + np.uint64(i + 1))
    return np.unique(mixed)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of `size` coordinates for each set, none of them empty; sets must not be empty."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full((len(sets), size), EMPTY)
    rows = np.arange(len(sets))  # rows of `out` with coordinates to fill
    held = out.copy()
    for turn in range(2 * size):
        hashes = _mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        least = np.full(held.size, EMPTY)
        np.minimum.at(least, owner * size + bins, (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(turn) << np.uint64(32))
        np.copyto(held, least.reshape(held.shape), where=held == EMPTY)
        full = (held != EMPTY).all(1)
        if full.any():
            out[rows[full]] = held[full]
            keep = ~full[owner]
            values, owner = values[keep], (np.cumsum(~full) - 1)[owner[keep]]
            rows, held = rows[~full], held[~full]
            if not len(rows):
                break
    return out


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a digest of their set, and a hash for each band."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", 2 << 20):
            sets = [shingle_hashes(text, size) for text in part.column("text").cast(pa.binary()).to_pylist()]
            bands = np.zeros((len(sets), BANDS), np.uint64)
            filled = [i for i, own in enumerate(sets) if len(own)]
            if filled:
                sketch = sketches([sets[i] for i in filled], BANDS * BAND_SIZE).reshape(len(filled), BANDS, BAND_SIZE)
                mixed = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
                for i in range(BAND_SIZE):
                    mixed = _mix(mixed * np.uint64(31) + sketch[:, :, i])
                bands[filled] = mixed
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(own) for own in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles bigint, set_key binary, bands array<bigint>")


def _confirm(cells: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links `a`, `b` between documents of a cell that are alike and not yet of one component.

    `cells` has `host`, `i`, `j` (naming a cell), `id`, `component`, `held` and `asked`: each asked
    document is compared with those held before it.
    """
    rows = (cells.join(docs, "id").repartition("host", "i", "j").sortWithinPartitions("host", "i", "j", "asked", F.desc("held"), "id")
            .select("host", "i", "j", "id", "component", "held", "asked", "text"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, root = None, [], {}

        def find(x):
            while root.setdefault(x, x) != x:
                x = root[x]
            return x

        for part in slices_by_bytes(batches, "text"):
            links = []
            columns = [part.column(i).to_pylist() for i in range(7)]
            for host, i, j, own, component, is_held, is_asked, text in zip(*columns, part.column("text").cast(pa.binary()).to_pylist()):
                if cell != (host, i, j):
                    cell, held, root = (host, i, j), [], {}
                mine = shingles(text, size)
                if is_asked:
                    for other, its_component, theirs in held:
                        less, more = sorted((len(mine), len(theirs)))
                        if 100 * less < percent * more or find(component) == find(its_component):
                            continue
                        common = len(mine & theirs)
                        if 100 * common >= percent * (less + more - common):
                            links.append((own, other))
                            root[find(component)] = find(its_component)
                if is_held:
                    held.append((own, component, mine))
            kind = part.column("id").type
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], kind), pa.array([b for _, b in links], kind)], ["a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compare, f"a {kind}, b {kind}")


def _pivot_cells(buckets: DataFrame) -> DataFrame:
    """Cells that compare the documents of each bucket with its first one."""
    pairs = buckets.where("id <> pivot").select("pivot", "id").distinct()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    counts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / CELL_DOCS).alias("parts"))
    pairs = pairs.join(counts, "pivot").select(F.col("pivot").alias("host"), F.pmod(part, "parts").alias("i"), "id", F.lit(False).alias("held"))
    pivots = counts.select(F.col("pivot").alias("host"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"),
                           F.col("pivot").alias("id"), F.lit(True).alias("held"))
    return pairs.unionByName(pivots).select("host", "i", F.lit(0).alias("j"), "id", F.col("id").alias("component"), "held", (~F.col("held")).alias("asked"))


def _rest_cells(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Cells for all pairs that share a bucket and are still of different components.

    The largest component of a bucket is host to the others: their documents are compared with
    each other and with the host's, in blocks.  No pair is a row, and documents of the host are
    not compared among themselves.
    """
    sized = components.join(components.groupBy("component").agg(F.count("*").alias("docs")), "component")
    own = buckets.select("band", "id").join(sized, "id").select("band", "component", "docs").distinct()
    hosts = (own.groupBy("band").agg(F.max(F.struct("docs", "component")).alias("host"), F.count("*").alias("n"))
             .where("n > 1").select("band", F.col("host.component").alias("host")))
    visits = own.join(hosts, "band").where("component <> host").select("host", "component").distinct()
    guests = visits.join(components, "component")
    parts = guests.groupBy("host").agg(F.ceil(F.count("*") / CELL_DOCS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    guests = guests.join(parts, "host").withColumn("part", F.pmod(part, "parts").cast("int"))
    sized_hosts = parts.join(sized.select("component", "docs").distinct(), F.col("host") == F.col("component")).select(
        "host", "parts", F.ceil(F.col("docs") / (4 * CELL_DOCS)).cast("int").alias("host_parts"))
    cell = lambda i, j, held, asked: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(held).alias("held"), F.lit(asked).alias("asked"))
    # Guests of parts i and j >= i meet in cell (i, j); part i meets the host's part k in cell (i, -1 - k).
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    met = F.concat(
        F.transform(F.filter(every, lambda j: j > F.col("part")), lambda j: cell(F.col("part"), j, True, False)),
        F.transform(F.filter(every, lambda i: i < F.col("part")), lambda i: cell(i, F.col("part"), False, True)),
        F.array(cell(F.col("part"), F.col("part"), True, True)),
        F.transform(F.sequence(F.lit(1), "host_parts"), lambda k: cell(F.col("part"), -k, True, False)))
    guests = guests.join(sized_hosts.select("host", "host_parts"), "host").select("host", "id", "component", F.inline(met))
    own_docs = (sized_hosts.join(components.withColumnRenamed("component", "host"), "host")
                .select("host", "id", F.col("host").alias("component"),
                        F.inline(F.transform(every, lambda i: cell(i, -1 - F.pmod(part, "host_parts"), False, True)))))
    return guests.unionByName(own_docs)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: id, `n_shingles` and `component_id`, the least id among its near-duplicates.

    Documents are linked when their sets of `shingle_words`-word shingles have a similarity of at
    least `percent` hundredths; components follow links.  Texts without words, null ones included,
    and rows without an id are linked with nothing; such a row's component is its own id.  Equal sets are handled as one
    document, so a text copied many times costs no more than its rows.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(_signatures(rows, shingle_words), "signatures")
    kinds = written(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("first"))
                    .select("set_key", "first.*"), "sets")
    members = kinds.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = written(members.join(shared, "band"), "buckets")
    texts = rows.dropna(subset=["id"])
    links = written(_confirm(_pivot_cells(buckets), texts, shingle_words, percent), "links")
    known = connected_components(links)
    in_buckets = buckets.select("id").distinct().join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    in_buckets = written(in_buckets, "components")
    more = _confirm(_rest_cells(buckets, in_buckets), texts, shingle_words, percent)
    joined = connected_components(in_buckets.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(more))
    kinds = kinds.select("set_key", "id").join(joined, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    found = signed.select("id", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key")).alias("set_key"))
    return found.join(kinds, "set_key", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
