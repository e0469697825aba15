"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over a prime number of slots, and the shards claim their
next free slot in round-robin order. This distributes slots as evenly as possible, and adding or
removing a shard moves few documents between the others. Assignment takes one hash and one lookup.
"""

from collections.abc import Iterable
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

SLOTS = 65_537
MAX_SLOTS = 1 << 20


def build_shard_lookup(shards: int | Iterable[int], n_slots: int = SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is the shard ids or a count (ids from 0)."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % d == 0 for d in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shard_ids) <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for each")

    def hash_shard(salt: str, shard: int) -> int:
        return int.from_bytes(
            blake2b(f"{salt} {shard}".encode(), digest_size=8).digest()
        )

    # Since the table size is prime, any stride visits every slot exactly once.
    next_slot = {shard: hash_shard("offset", shard) % n_slots for shard in shard_ids}
    stride = {
        shard: hash_shard("stride", shard) % (n_slots - 1) + 1 for shard in shard_ids
    }
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), n_slots):
        while next_slot[shard] in slot_to_shard:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % n_slots
        slot_to_shard[next_slot[shard]] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    docs: DataFrame, shards: int | Iterable[int], n_slots: int = SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The shard key is ``doc_id``, so rows with the same id get the same shard regardless of text.
    Rows with a null id fall back to the text, which may also be null. Empty input yields empty
    output. The lookup table has at most `MAX_SLOTS` rows and is broadcast to avoid a shuffle.
    """
    slot_to_shard = split(
        lit(" ".join(map(str, build_shard_lookup(shards, n_slots)))), " "
    ).cast("array<int>")
    lookup = docs.sparkSession.range(1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )
    docs = docs.drop("slot", "shard")
    shard_key = coalesce(docs["doc_id"].cast("string"), docs["text"])
    slot = pmod(xxhash64(shard_key), lit(n_slots)).cast("int")
    return docs.join(broadcast(lookup), slot == lookup["slot"])


def write_shards(
    docs: DataFrame, path: str, shards: int | Iterable[int], n_slots: int = SLOTS
) -> None:
    """Write the rows as Parquet to a new path, partitioned by shard.

    The rebalance hint coalesces a small shard into one file and splits a large one across tasks.
    """
    sharded = assign_shards(docs, shards, n_slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
