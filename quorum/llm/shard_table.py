"""Assigning rows to shards through a permutation-filled lookup table.

The table has a prime number of slots. Each shard prefers the slots in an order
of its own, and the shards take turns claiming their next free one, so all get
equal shares. A row's key hashes to a slot, and the broadcast table gives the
shard. When a shard is added or removed, most slots keep theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537  # a prime well above 100 times the number of shards


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard of every slot; ``slots`` must be prime."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and no more than there are slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        orders.append([first, step])
    table: list[str | None] = [None] * slots
    free = slots
    while True:
        for name, order in zip(shards, orders, strict=True):
            while table[order[0]] is not None:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = name
            free -= 1
            if not free:
                return table


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``df`` with the ``shard`` of each row, by its ``key`` alone.

    Equal keys share a shard. Rows without a key are spread by their other
    columns instead, so that they don't all meet in one. A column named
    ``shard`` is replaced.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(list(enumerate(fill_table(shards, slots))), "_slot int, shard string")
    df = df.drop("shard")
    whole = F.xxhash64(F.to_json(F.struct(*df.columns)))
    hashed = F.when(F.col(key).isNull(), whole).otherwise(F.xxhash64(key))
    placed = df.withColumn("_slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    # The table's size is fixed by ``slots``.
    return placed.join(F.broadcast(table), "_slot").drop("_slot")


def write_shards(df: DataFrame, folder: str, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> None:
    """Write ``df`` as Parquet, a folder ``shard=<name>`` for each shard. The
    rows of a shard meet in as few files as their size allows."""
    placed = assign_shards(df, key, shards, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
