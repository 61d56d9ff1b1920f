"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. Shards take turns, each claiming its next free slot, until the table is full.
All then own the same number of slots, give or take one, and when a shard is added
or removed, few slots of the others change hands.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots for each shard at least; a shard's load is then even to about a percent.
SLOTS = 100
#: The table is broadcast, so its size is bounded.
MOST_SHARDS = 10_000


def _prime(least: int) -> int:
    while any(least % d == 0 for d in range(2, int(least**0.5) + 1)):
        least += 1
    return least


def lookup_table(shards: Sequence[str], size: int | None = None) -> list[int]:
    """Index of the shard that owns each slot. `size` must be prime; keep it when
    shards change, or every slot may."""
    if not 0 < len(shards) <= MOST_SHARDS or len(set(shards)) < len(shards):
        raise ValueError(f"from 1 to {MOST_SHARDS} different shard names are needed")
    size = size or _prime(SLOTS * len(shards))
    hashed = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    nexts, skips = [h % size for h in hashed], [(h >> 64) % (size - 1) + 1 for h in hashed]
    owners, free = [-1] * size, size
    while free:
        for shard, skip in enumerate(skips):
            while owners[nexts[shard]] >= 0:
                nexts[shard] = (nexts[shard] + skip) % size
            owners[nexts[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def place(rows: DataFrame, shards: Sequence[str], key: Sequence[str] = ("doc_id",), size: int | None = None) -> DataFrame:
    """Add `slot` and `shard` (a name) to each row. The key alone decides, so rows
    with equal keys share a shard, as do all whose key is null; choose a key that
    no large share of the rows has in common. No rows are moved. Columns that are
    called slot or shard already are replaced."""
    owners = lookup_table(shards, size)
    table = rows.sparkSession.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)], "slot long, shard string")
    slots = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(*key), F.lit(len(owners)).cast("long")))
    return slots.join(F.broadcast(table), "slot").select(*(c for c in slots.columns if c != "slot"), "slot", "shard")
