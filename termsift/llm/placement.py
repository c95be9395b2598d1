"""Place rows on shards with a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size. The shards take turns; at its turn a shard claims the next slot of its
order that is still free. All shards end up with the same number of slots, give
or take one, and when a shard is added or removed nearly all slots keep their
shard. A row's slot is the hash of its key modulo the table size, so placing a
row is one lookup in a small broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard index of every slot.

    ``size`` must be prime, so that any step visits every slot, and at least the
    number of shards. Shard names must differ. The result depends on the names,
    not on their order in the list, except for the index values themselves.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be a non-empty list of different names")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime, no smaller than the number of shards")
    turns = []
    for index in sorted(range(len(shards)), key=shards.__getitem__):
        digest = hashlib.sha256(shards[index].encode()).digest()
        start = int.from_bytes(digest[:8], "big") % size
        step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1
        turns.append([index, start, step])
    table = [-1] * size
    free = size
    while True:
        for turn in turns:
            index, slot, step = turn
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = index
            turn[1] = slot
            free -= 1
            if not free:
                return table


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot int, shard string``: ``size`` rows, whatever the data."""
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*[F.lit(s) for s in shards])
    slots = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return slots.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place(
    df: DataFrame,
    shards: list[str],
    key: str | list[str],
    size: int = TABLE_SIZE,
) -> DataFrame:
    """The key columns of every row with its ``slot`` and ``shard``.

    Rows with equal keys share a shard, so the key should be one that no large
    group of rows has in common, such as the document id. A null in the key
    takes no part in its hash; a key of nulls only therefore has one fixed slot.
    Repeated rows are kept, an empty table gives an empty result, and other
    columns, whatever their names, are left out. Key columns must not be called
    ``slot`` or ``shard``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(size)).cast("int")
    rows = df.select(*keys, slot.alias("slot"))
    return rows.join(F.broadcast(slot_table(df.sparkSession, shards, size)), "slot").select(
        *keys, "slot", "shard"
    )
