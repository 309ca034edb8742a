"""Stable placement of documents in weighted shards.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the next free slot of its
order, until the table is full, so all get nearly equal parts; a shard of
weight 2 takes two turns.  A document's hash names its slot, and one look at the
table, which has a fixed size and is broadcast, names its shard.  When a shard
is added or removed, few documents of the other shards move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns, read_texts

TABLE_SIZE = 65_537
SHARDS = 64


def fill_table(weights: dict[str, int], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot.  ``size`` is a prime well above the number of shards."""
    if not any(w > 0 for w in weights.values()):
        raise ValueError("no shard to place documents in")
    table: list[str | None] = [None] * size
    orders = {}
    for name in sorted(weights):
        digest = hashlib.sha256(name.encode()).digest()
        orders[name] = [int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1]
    left = size
    while True:
        for name, order in orders.items():
            for _ in range(weights[name]):
                while table[order[0]] is not None:
                    order[0] = (order[0] + order[1]) % size
                table[order[0]] = name
                left -= 1
                if not left:
                    return table


def place(df: DataFrame, weights: dict[str, int], key_col: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add slot and shard to every row by the hash of its key; null keys share a slot."""
    slots = df.sparkSession.createDataFrame(list(enumerate(fill_table(weights, size))), "slot long, shard string").hint("broadcast")
    return df.withColumn("slot", F.pmod(F.xxhash64(key_col), F.lit(size))).join(slots, "slot")


def write_shards(df: DataFrame, path: str, weights: dict[str, int], key_col: str = "doc_id", files_per_shard: int = 4) -> None:
    """Write one folder of files per shard, with whole rows and their slot."""
    placed = place(df, weights, key_col)
    placed.repartition(len(weights) * files_per_shard, "shard", F.col("slot") % files_per_shard).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and size of every document of the whole table, for 64 equal shards."""
    docs = plain_columns(read_texts(spark, data_dir, "documents"), doc_id="doc_id", n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return place(docs, {f"shard-{k:03d}": 1 for k in range(SHARDS)}).select("doc_id", "shard", "slot", "n_bytes")
