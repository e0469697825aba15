"""Compute the corpus-wide frequency of each document's n-grams.

Exploding to one row per n-gram, aggregating and joining back would shuffle many times the corpus
size. Instead:

1. Documents are hash-partitioned by id into blocks of a few megabytes.
2. Each block pre-aggregates its n-grams and sends one packed request to each hash-range slice.
3. Each slice merges the partial aggregates and responds to every request.
4. Each block is cogrouped with its responses and computes the results for its documents.

Blocks and slices grow in number with the corpus, not in size, and nothing is broadcast or
collected. A block sends each n-gram only once, regardless of its frequency.

An all-to-all exchange between blocks and slices would need a number of rows quadratic in the corpus
size, so requests are routed through a butterfly network with enough hops to keep each within
`FAN_OUT`. An intermediate relay merges the requests it receives, forwards them to the next hop like
any other block, and passes the responses back.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from shelfspark.llm.arrays import Ragged, factorise, lengths_to_offsets

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 4
# Maximum rows that a block or relay sends or receives. This leaves about 20 keys per row.
FAN_OUT = 1 << 15

REQUEST_SCHEMA = "block long, sender long, keys binary, amounts binary"
RESPONSE_SCHEMA = "block long, sender long, changes binary"


class Block(ABC):
    """Base class for an operator's logic on one block of rows, sorted by ``doc_id``."""

    #: The aggregate functions that merge the values of equal keys, one per value column.
    combiners: tuple[np.ufunc, ...]
    #: The number of bytes used to distinguish keys within a slice.
    key_bytes: int
    #: The uniformly distributed 64-bit hash of every n-gram, including duplicates.
    keys: np.ndarray

    @abstractmethod
    def amounts(self) -> list[np.ndarray]:
        """Return the values to aggregate: for each combiner, one 64-bit integer per key."""

    @abstractmethod
    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        """Compute the block's result from the corpus-wide aggregates."""


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Estimate the number of blocks of ``block_bytes`` needed to hold the documents."""
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[
        0
    ]
    return (total_bytes or 0) // block_bytes + 1


class Hop(NamedTuple):
    """One routing step, which resolves one digit of a key's destination slice id."""

    slices: int
    base: int
    place_value: int

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return each key's receiver: the sender id with this hop's digit from the key's slice."""
        slice_ids = ((keys >> 32) * np.uint64(self.slices) >> 32).astype(np.uint32)
        digits, sender_digit = (
            x // self.place_value % self.base for x in (slice_ids, sender)
        )
        receivers = digits * self.place_value + (
            sender - sender_digit * self.place_value
        )
        return receivers.astype(np.min_scalar_type(self.slices))


def plan_route(num_blocks: int, fan_out: int = FAN_OUT) -> list[Hop]:
    """Return the shortest route from ``num_blocks`` blocks to at least as many slices."""
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    num_hops = next(n for n in count(1) if fan_out**n >= num_blocks)
    base = next(base for base in count(1) if base**num_hops >= num_blocks)
    return [Hop(base**num_hops, base, base**digit) for digit in range(num_hops)]


def with_corpus_totals(
    df: DataFrame,
    num_blocks: int,
    kind: type[Block],
    schema: str,
    fan_out: int = FAN_OUT,
    **options
) -> DataFrame:
    """Build each block as ``kind(table, **options)`` and return its results in ``schema``."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_blocks // BLOCKS_PER_TASK, min(num_blocks, 2 * parallelism)
    )

    def group_by_block(keyed_df: DataFrame) -> GroupedData:
        return keyed_df.repartition(num_partitions, "block").groupBy("block")

    def run_exchange(
        senders: GroupedData,
        read: Callable[[pa.Table], Block],
        output_schema: str,
        hops: list[Hop],
    ) -> DataFrame:
        hop, *remaining_hops = hops
        key_bytes = 8 if remaining_hops else kind.key_bytes
        make_relay = partial(_Relay, combiners=kind.combiners, key_bytes=key_bytes)

        def build_requests(table: pa.Table) -> pa.Table:
            return _PartialAggregate(read(table), table["block"][0], hop).questions(
                key_bytes
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return make_relay(requests).finish_alone()

        def finish_block(table: pa.Table, responses: pa.Table) -> pa.Table:
            block = read(table)
            return block.finish(
                _PartialAggregate(block, table["block"][0], hop).totals(responses)
            )

        receivers = group_by_block(senders.applyInArrow(build_requests, REQUEST_SCHEMA))
        if remaining_hops:
            responses_df = run_exchange(
                receivers, make_relay, RESPONSE_SCHEMA, remaining_hops
            )
        else:
            responses_df = receivers.applyInArrow(build_responses, RESPONSE_SCHEMA)
        return senders.cogroup(group_by_block(responses_df)).applyInArrow(
            finish_block, output_schema
        )

    def read_block(table: pa.Table) -> Block:
        return kind(table.sort_by("doc_id"), **options)

    blocks_df = df.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    return run_exchange(
        group_by_block(blocks_df), read_block, schema, plan_route(num_blocks, fan_out)
    )


class _Relay(Block):
    """The requests received by one relay or slice."""

    def __init__(
        self, requests: pa.Table, combiners: tuple[np.ufunc, ...], key_bytes: int
    ):
        self.questions = requests.sort_by("sender")
        self.combiners = combiners
        keys = Ragged.from_binary(self.questions["keys"], np.uint8).values.reshape(
            -1, key_bytes
        )
        self.keys = np.pad(keys, [(0, 0), (0, 8 - key_bytes)]).view("<u8").ravel()
        self.sent = _from_varints(self.questions["amounts"])

    def amounts(self) -> list[np.ndarray]:
        return list(self.sent.values.reshape(len(self.keys), -1).T)

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        """Return the totals as XOR deltas from the values sent: zero for keys unique to a block."""
        deltas = Ragged(
            np.column_stack(totals).ravel() ^ self.sent.values, self.sent.offsets
        )
        addresses = {
            "block": self.questions["sender"],
            "sender": self.questions["block"],
        }
        return pa.table(addresses | {"changes": _to_varints(deltas)})

    def finish_alone(self) -> pa.Table:
        """Build the responses at a final slice, which has every partial aggregate for its keys."""
        _, group_ids = factorise(self.keys)
        return self.finish(
            list(
                _combine_amounts(self.combiners, self.amounts(), group_ids)[group_ids].T
            )
        )


class _PartialAggregate:
    """A block's distinct keys and their pre-aggregated values, sorted by receiver."""

    def __init__(self, block: Block, sender: pa.Scalar, hop: Hop):
        keys, self.place = factorise(block.keys)
        receiver_ids = hop.receivers(sender.as_py(), keys)
        self.sender = sender
        self.order = np.argsort(receiver_ids, kind="stable")
        self.receivers, key_counts = np.unique(receiver_ids, return_counts=True)
        self.offsets = lengths_to_offsets(key_counts)
        self.keys = keys[self.order].view(np.uint8).reshape(-1, 8)
        self.amounts = _combine_amounts(block.combiners, block.amounts(), self.place)[
            self.order
        ]

    def questions(self, key_bytes: int) -> pa.Table:
        keys = Ragged(self.keys[:, :key_bytes].ravel(), self.offsets * key_bytes)
        amounts = Ragged(self.amounts.ravel(), self.offsets * self.amounts.shape[1])
        return pa.table(
            {
                "block": self.receivers.astype(np.int64),
                "sender": pa.repeat(self.sender, len(self.receivers)),
                "keys": keys.to_binary(),
                "amounts": _to_varints(amounts),
            }
        )

    def totals(self, responses: pa.Table) -> list[np.ndarray]:
        deltas = _from_varints(responses.sort_by("sender")["changes"]).values
        totals = np.empty_like(self.amounts)
        totals[self.order] = self.amounts ^ deltas.reshape(totals.shape)
        return [column[self.place] for column in totals.T]


def _combine_amounts(
    combiners: tuple[np.ufunc, ...], amounts, group_ids: np.ndarray
) -> np.ndarray:
    columns = []
    for combiner, column in zip(combiners, amounts):
        identity = (
            np.iinfo(np.int64).max if combiner is np.minimum else combiner.identity
        )
        columns.append(np.full(group_ids.max(initial=-1) + 1, identity, np.int64))
        combiner.at(columns[-1], group_ids, column)
    return np.column_stack(columns)


def _to_varints(numbers: Ragged) -> pa.Array:
    """Encode as LEB128 varints: seven bits per byte, lowest first, plus a continuation bit."""
    remaining = numbers.values.view(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    starts = lengths_to_offsets(widths)
    buffer = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        buffer[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(buffer, starts[numbers.offsets]).to_binary()


def _from_varints(column: pa.ChunkedArray) -> Ragged:
    packed = Ragged.from_binary(column, np.uint8)
    buffer = packed.values
    last_byte_idx = np.flatnonzero(buffer < 0x80)
    numbers = buffer[last_byte_idx].astype(np.int64)
    pending = np.flatnonzero(buffer[last_byte_idx - 1] >= 0x80)
    positions = last_byte_idx[pending] - 1
    while len(positions):
        numbers[pending] = numbers[pending] << 7 | buffer[positions] & 0x7F
        has_more = buffer[positions - 1] >= 0x80
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return Ragged(numbers, np.searchsorted(last_byte_idx, packed.offsets))
