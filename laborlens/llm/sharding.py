"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size.  The shards
take turns claiming their next free slot until the table is full, so each holds the same number
of slots, give or take one, and most slots keep their shard when shards are added or removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, and far above the number of shards: slots differ by one among about a hundred or more


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that holds each slot."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct names, at least one and no more than the table has slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table's size must be prime, not {size}")
    slots, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        slots.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            slot = slots[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            slots[shard] = (slot + step) % size
            free -= 1
            if not free:
                break
    return table


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the column ``shard`` (replaced if there is one).

    Rows with equal keys share a shard.  Rows whose key is null are spread by their other values
    of simple types, so that many of them do not meet in one shard.
    """
    rows = rows.drop("shard")
    simple = [F.col(f"`{f.name}`") for f in rows.schema if f.dataType.typeName() not in ("map", "variant")]
    slot = F.pmod(F.when(F.col(key).isNull(), F.xxhash64(*simple)).otherwise(F.xxhash64(key)), F.lit(size))
    names = F.array(*[F.lit(name) for name in shards])
    table = rows.sparkSession.createDataFrame(list(enumerate(fill_table(shards, size))), "slot long, owner int")
    # The rows travel in a struct, so that their names cannot clash with the table's.
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), slot.alias("slot"))
    # The table has `size` rows whatever the input holds, which bounds the broadcast.
    return placed.join(F.broadcast(table), "slot").select("row.*", F.get(names, F.col("owner")).alias("shard"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document, by doc_id."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id")
    return assign_shards(documents, "doc_id", [f"shard-{i:05d}" for i in range(shards)])
