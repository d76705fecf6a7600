"""Spread records over shards through a fixed number of virtual slots.

Each record hashes into one of a few thousand slots by its key.  The bytes of every slot are summed,
and a slot-to-shard map is edited until the shards hold nearly equal bytes.  The map is stored in
versions: a later run starts from the newest version and moves as few slots as it needs, so most
records stay where they are.  Only the slot totals, whose number never grows, reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce_reports.sources.storage import path_exists

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) plus eight for the record's length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def rebalance(shard_of: Sequence[int], loads: Sequence[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until moving one more slot no longer evens out the fullest shard.

    Each step moves from the fullest to the emptiest shard the slot closest to half their difference.
    Slots of shards that no longer exist start on shard ``slot % shards``.
    """
    edited = [s if s < shards else slot % shards for slot, s in enumerate(shard_of)]
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    for slot, shard in enumerate(edited):
        if loads[slot]:
            held[shard].add(slot)
            total[shard] += loads[slot]
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        movable = [slot for slot in held[full] if loads[slot] < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        total[full] -= loads[slot]
        total[empty] += loads[slot]
        edited[slot] = empty


def read_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """Newest version number and map under ``path``; version 0 and an empty map where there is none."""
    if not path_exists(spark, path):
        return 0, []
    rows = spark.read.schema(MAP_SCHEMA).parquet(path)
    newest = rows.agg(F.max("version").alias("version"))
    found = rows.join(F.broadcast(newest), "version").orderBy("slot").collect()
    return (found[0]["version"], [r["shard"] for r in found]) if found else (0, [])


def write_map(spark: SparkSession, path: str, version: int, shard_of: Sequence[int]) -> None:
    """Append one version of the map in a single file, so that readers see it whole or not at all."""
    shard = F.get(F.from_json(F.lit(json.dumps(list(shard_of))), "array<int>"), F.col("id").cast("int"))
    rows = spark.range(0, len(shard_of), 1, 1).select(F.lit(version).alias("version"), F.col("id").cast("int").alias("slot"), shard.alias("shard"))
    rows.write.mode("append").parquet(path)


def assign_shards(docs: DataFrame, map_path: str, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """One row per record: key, size, text_crc32, virtual_slot, shard and its position in the shard.

    Writes a new version of the map under ``map_path``.  Positions run from 0 without gaps in each
    shard, by virtual slot and then key.  Null keys share one slot; a null text counts as empty; rows
    that repeat a key lie side by side in one shard.  An empty table gives an empty result and a map
    with every slot on shard ``slot % shards``.  Other columns are not read.
    """
    spark = docs.sparkSession
    records = docs.select(
        docs[key].alias("key"),
        record_size(docs[text]).alias("size"),
        F.crc32(F.coalesce(docs[text], F.lit(""))).alias("text_crc32"),
        slot_of(docs[key], slots).alias("virtual_slot"),
    )
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    loads, rows = [0] * slots, [0] * slots
    for r in sums:
        loads[r["virtual_slot"]], rows[r["virtual_slot"]] = r["bytes"], r["rows"]

    version, known = read_map(spark, map_path)
    shard_of = rebalance(known if len(known) == slots else [slot % shards for slot in range(slots)], loads, shards)
    write_map(spark, map_path, version + 1, shard_of)

    first, filled = [0] * slots, [0] * shards
    for slot, shard in enumerate(shard_of):
        first[slot] = filled[shard]
        filled[shard] += rows[slot]
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size"))
    return records.select(
        "key",
        "size",
        "text_crc32",
        "virtual_slot",
        F.get(F.from_json(F.lit(json.dumps(shard_of)), "array<int>"), F.col("virtual_slot")).alias("shard"),
        (F.get(F.from_json(F.lit(json.dumps(first)), "array<bigint>"), F.col("virtual_slot")) + in_slot - 1).alias("position"),
    )
