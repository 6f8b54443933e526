"""Placing documents on shards through a permutation-filled lookup table.

Every shard orders all slots of a prime-sized table by a permutation of its own.
The shards take turns claiming the first slot of their order that is still
free, so each owns the same number of slots, give or take one, and a change of
the shard list leaves most slots with their owner. Placing a document is one
look into the broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import read_documents

# A prime well above the number of shards; also the number of rows that are broadcast.
TABLE_SIZE = 65_537
SHARDS = 256


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard, by its place in `shards`, that owns each slot. `size` must be prime and at least their number."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shard names must be distinct, and no more than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    # Steps of any size below a prime visit every slot once.
    slots = [int.from_bytes(d[:8]) % size for d in digests]
    steps = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[slots[shard]] >= 0:
            slots[shard] = (slots[shard] + steps[shard]) % size
        owner[slots[shard]] = shard
    return owner


def place(docs: DataFrame, shards: list[str], key_col: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """(doc_id, slot, shard) for every row of `docs`.

    Rows with equal keys, null included, share a slot. Other columns are not read.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, size))], "slot long, shard string")
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(size))
    return docs.select(F.col(key_col).alias("doc_id"), slot.alias("slot")).join(F.broadcast(table), "slot") \
        .select("doc_id", "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 256."""
    return place(read_documents(spark, tables_dir), [f"shard-{i:03d}" for i in range(SHARDS)])
