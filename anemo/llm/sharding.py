"""Placement of documents on shards through a lookup table that shards fill in turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime; about a thousand slots for each of 64 shards, so shares differ by under 1 %.
TABLE_SIZE = 65537
#: The table is broadcast, so its size has a fixed bound of a few MB.
MAX_TABLE_SIZE = 1_000_003


def shard_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (position in ``shards``) that owns each slot.

    Each shard visits all slots in an order of its own (a start and a step
    from its name; any step works as ``size`` is prime).  Shards take turns,
    each claiming the first free slot in its order.  So shares differ by one
    slot at most, and when a shard leaves, few slots of the others move.
    """
    if not 1 <= len(set(shards)) == len(shards) <= size:
        raise ValueError("shards need distinct names, and no more of them than slots")
    if size > MAX_TABLE_SIZE or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    at, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1)
    owner, free = [-1] * size, size
    while free:
        for k, step in enumerate(steps[:free]):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step) % size
            owner[at[k]] = k
            free -= 1
    return owner


def place(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``key``, ``slot`` and ``shard`` of every row.

    Equal keys share a shard, so repeated rows do too.  Rows without a key
    spread by their other columns.  Empty tables give empty results.  The
    length of texts does not matter: only the key column is read, apart from
    the rows that have no key.  One broadcast join, no shuffle.
    """
    table = df.sparkSession.createDataFrame([(k, shards[n]) for k, n in enumerate(shard_table(shards, size))], "slot int, shard string")

    def slots(rows: DataFrame, *by: Column | str) -> DataFrame:
        return rows.select(F.col(key), F.pmod(F.xxhash64(*by), F.lit(size)).cast("int").alias("slot"))

    keyed = slots(df.where(F.col(key).isNotNull()), key)
    # JSON, since maps cannot be hashed.
    others = slots(df.where(F.col(key).isNull()), *[F.to_json(F.struct(F.col(f"`{c}`"))) for c in df.columns])
    return keyed.union(others).join(F.broadcast(table), "slot").select(key, "slot", "shard")
