"""Placing documents on shards by a lookup table.

Each shard ranks the slots of a table of prime size in its own order. The shards take
turns, and each claims its best slot that is still free, until the table is full. All
shards get the same number of slots, give or take one, and a change in the number
of shards moves few others' slots. A key's hash names its slot, so placing a row is
one lookup and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table

SLOTS = 65_537    # a prime, some hundred times the number of shards
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (by place in ``shards``) that owns each slot."""
    if not shards or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("there must be a shard, and the number of slots must be prime")
    from zlib import crc32
    place = [crc32(f"start {s}".encode()) % slots for s in shards]
    step = [crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def shard_of(keys: list[Column], shards: list[str], slots: int = SLOTS) -> Column:
    """The shard's place in ``shards`` for a row with these keys. Rows with equal keys
    go to the same shard; null is a key like any other.

    The table travels with the plan as one text of fixed-width numbers, whose size
    follows ``slots`` alone."""
    width = len(str(len(shards)))
    table = F.lit("".join(f"{s:0{width}d}" for s in lookup_table(shards, slots)).encode())
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return F.substring(table, slot * width + 1, F.lit(width)).cast("string").cast("int")


def assign_shards(docs: DataFrame, shards: list[str], keys: tuple[str, ...] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """``docs`` with a column ``shard``; a column of that name is replaced."""
    return docs.withColumn("shard", shard_of([F.col(k) for k in keys], shards, slots))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with the size that it adds there."""
    docs = assign_shards(read_table(spark, sf_dir, "documents"), [f"shard-{k:05d}" for k in range(SHARDS)])
    return docs.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
