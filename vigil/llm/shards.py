"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots.  A small versioned table maps slots to shards; it is
made from the bytes that each slot holds, and is edited, not made anew, when shards are added
or have grown apart.  Records move only with their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; the same for ever, whatever the number of shards."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones included, from columns `virtual_slot` and `size`."""
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(held, "virtual_slot", "left").fillna(0, ["slot_bytes", "slot_rows"])


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: `version`, `virtual_slot`, `shard`, `slot_bytes`, `slot_rows`.

    A shard keeps slots of the current map up to an equal share of all bytes.  The other slots, all
    of them when there is no current map, go one by one, the largest first, to the shard that then
    holds least.  The work is over one row for each slot, whatever the number of records.
    """
    if current is None:
        current = sizes.select("virtual_slot", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    placed = sizes.join(current.select("virtual_slot", "shard", "version"), "virtual_slot")
    share = F.sum("slot_bytes").over(Window.partitionBy()) / shards
    held = F.sum("slot_bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    placed = placed.withColumn("kept", F.coalesce((F.col("shard") < shards) & (held <= share), F.lit(False)))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s["kept"] & (s["shard"] == shard)), F.lit(0).cast("long"), lambda n, s: n + s["slot_bytes"]))
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))

    def place(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == least, load + slot["slot_bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(least)).alias("shards"))

    loose = F.array_sort(F.filter("slots", lambda s: ~s["kept"]), lambda a, b: F.when(a["slot_bytes"] > b["slot_bytes"], -1)
                         .when(a["slot_bytes"] < b["slot_bytes"], 1).otherwise(a["virtual_slot"] - b["virtual_slot"]))
    slots = placed.agg(F.max("version").alias("version"), F.collect_list(
        F.struct("virtual_slot", "shard", "kept", "slot_bytes", "slot_rows")).alias("slots")).withColumn("loose", loose)
    slots = slots.withColumn("dealt", F.aggregate("loose", start, place, lambda state: state["shards"]))
    whole = F.concat(
        F.filter("slots", lambda s: s["kept"]),
        F.transform("loose", lambda s, i: s.withField("shard", F.element_at("dealt", i + 1))))
    return slots.select((F.col("version") + 1).alias("version"), F.inline(whole)).drop("kept")


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version of the map to the maps stored in `folder`; one that is there already is an error."""
    version = slot_map.first()["version"]
    slot_map.drop("version").coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest."""
    maps = spark.read.parquet(folder)
    return maps.where(F.col("version") == (maps.agg(F.max("version")).first()[0] if version is None else version))


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add `shard` and `slot`, the record's place in its shard: 0, 1, 2, ... without a gap.

    Records are numbered within their virtual slot, by the columns `order`, after the rows of
    the shard's earlier slots; so no task sorts more than a virtual slot.
    """
    first = F.sum("slot_rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("slot_rows")
    slots = slot_map.select("virtual_slot", "shard", first.alias("first_row"))  # a row for each slot: small by design
    at = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (records.withColumn("at", at).join(F.broadcast(slots), "virtual_slot")
            .withColumn("slot", (F.col("first_row") + F.col("at")).cast("long")).drop("first_row", "at"))
