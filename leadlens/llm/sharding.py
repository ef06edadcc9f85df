"""Even and stable placement of rows on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming its most preferred free slot, until the table is full. Slot
counts differ by at most one, and when a shard is added or removed few other slots move. A
row's key hashes to a slot; the table is a fixed-size broadcast, so placement is one lookup.

Odd input: null keys go to the slot of the null hash; repeated keys share a shard. Other
columns pass through; existing columns named like the result are replaced.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot; ``slots`` must be prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, and no more than the slots")
    start, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, filled = [-1] * slots, 0
    while True:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            owner[start[shard]] = shard
            filled += 1
            if filled == slots:
                return owner


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the ``slot`` of each key and the ``shard`` that owns it."""
    owners = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = rows.sparkSession.createDataFrame(owners, "slot int, shard string")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot", "left")
