"""Enforce the cap on new SKUs per search page.

Each page has ``cap + 1`` slots (the ``seat`` column), assigned in card order to SKUs with no slot
on an earlier page of the run. SKUs in the first ``cap`` slots are accepted. The SKU in the last
slot is dropped for the whole run. Cards after it are skipped, so their SKUs can still get a slot on
a later page. With a cap of 2, pages ABCD and CDEF accept A, B, D and E.

In most runs no page has more first-seen SKUs than the cap, so deduplicating by SKU is enough.
Otherwise each page depends on all previous pages, which no window function can express. Those runs
use one of three exact strategies, which bound the number of keys a task holds for any one run:

* A run of normal size is processed in a single sorted pass.
* A larger run is processed in parallel by deferred acceptance (Gale and Shapley, 1962): every SKU
  proposes its earliest card, pages reject the cards after their last slot, and the rejected SKUs
  propose again.
* If that needs more iterations to converge than processing the run slice by slice would take, the
  remaining cards are processed in sequential slices instead.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit, struct

from shelfspark.operators.relational import (
    MAX_BROADCAST_KEYS,
    first_per_group,
    null_safe_join,
    with_row_number,
)
from shelfspark.sources.schemas import RUN_KEY
from shelfspark.sources.tables import read_parquet
from shelfspark.sources.workspace import materialize, new_workspace_path

CARDS_PER_TASK = 250_000
SKU_KEY = [*RUN_KEY, "sku"]


class CardOrder(NamedTuple):
    """Columns that identify and sort the pages in a run, and that sort the cards within a page."""

    page: tuple[str, ...]
    within_page: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.page, *self.within_page]

    @property
    def page_key(self) -> list[str]:
        return [*RUN_KEY, *self.page]


# Card archives have one page per search term. In landed data, each ingested copy is its own page.
ARCHIVE_ORDER = CardOrder(("query_idx",), ("card_pos", "card_id"))
LANDED_ORDER = CardOrder(("query_idx", "page_id"), ("card_pos",))


def apply_page_cap(
    cards: DataFrame, order: CardOrder, cards_per_task: int = CARDS_PER_TASK
) -> DataFrame:
    """Return the accepted cards, given eligible cards with their retailer's ``cap`` column.

    The input is scanned multiple times, so materialise it first if it is expensive to compute.
    """
    card_key = [*SKU_KEY, *order.columns]
    keys = cards.select(*card_key, "cap")
    over_cap_runs = materialize(_find_runs_over_cap(keys, order))
    num_runs, max_run_size = over_cap_runs.agg(count("*"), F.max("cards")).first()
    if not num_runs:
        return first_per_group(cards, SKU_KEY, order.columns)
    if num_runs <= MAX_BROADCAST_KEYS:
        over_cap_runs = broadcast(over_cap_runs)
    is_small = col("cards") <= cards_per_task
    slots = _seat_in_one_pass(
        null_safe_join(keys, over_cap_runs.where(is_small), RUN_KEY, "semi"), order
    )
    if max_run_size > cards_per_task:
        large_run_keys = null_safe_join(
            keys, over_cap_runs.where(~is_small), RUN_KEY, "semi"
        )
        # Only a SKU's first card on a page can be assigned a slot.
        large_run_keys = first_per_group(
            large_run_keys, [*order.page_key, "sku"], order.within_page
        )
        slots = slots.unionByName(
            _apply_cap_iteratively(large_run_keys, order, cards_per_task)
        )
    within_cap, over_cap = (
        null_safe_join(cards, over_cap_runs, RUN_KEY, how) for how in ("anti", "semi")
    )
    accepted = over_cap.join(slots.where("seat <= cap"), card_key, "semi")
    return first_per_group(within_cap.unionByName(accepted), SKU_KEY, order.columns)


def _find_runs_over_cap(keys: DataFrame, order: CardOrder) -> DataFrame:
    """Return runs where a page's first-seen SKUs exceed the cap, with their ``cards`` count."""
    return (
        keys.groupBy(*SKU_KEY, "cap")
        .agg(F.min(struct(*order.page)).alias("first_page"), count("*").alias("cards"))
        .groupBy(*RUN_KEY, "cap", "first_page")
        .agg(count("*").alias("sightings"), F.sum("cards").alias("cards"))
        .groupBy(*RUN_KEY)
        .agg(expr("bool_or(sightings > cap) AS crowded"), F.sum("cards").alias("cards"))
        .where("crowded")
    )


def _seat_in_one_pass(cards: DataFrame, order: CardOrder) -> DataFrame:
    """Return the cards that are assigned a slot, with the slot number in ``seat``."""
    page_key = order.page_key
    run_key_len = len(RUN_KEY)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_page = ()
        assigned_skus = set()
        slots_used = 0
        for batch in batches:
            pages = zip(*(batch[name].to_pylist() for name in page_key))
            slots = []
            for page, sku, cap in zip(
                pages, batch["sku"].to_pylist(), batch["cap"].to_pylist()
            ):
                if page != current_page:
                    if page[:run_key_len] != current_page[:run_key_len]:
                        assigned_skus.clear()
                    current_page, slots_used = page, 0
                can_assign = slots_used <= cap and sku not in assigned_skus
                if can_assign:
                    assigned_skus.add(sku)
                    slots_used += 1
                slots.append(slots_used if can_assign else None)
            slot_array = pa.array(slots, pa.int64())
            yield batch.append_column("seat", slot_array).filter(slot_array.is_valid())

    schema = cards.withColumn("seat", lit(None).cast("long")).schema
    sorted_cards = cards.repartition(*RUN_KEY).sortWithinPartitions(
        *RUN_KEY, *order.columns
    )
    return sorted_cards.mapInArrow(assign_slots, schema)


def _apply_cap_iteratively(
    cards: DataFrame, order: CardOrder, cards_per_task: int
) -> DataFrame:
    """Prune unreachable cards until no page has more proposals than slots."""
    card_position = struct(*order.within_page)
    iterations = 0
    while True:
        cards = materialize(cards)
        max_run_size = cards.groupBy(*RUN_KEY).count().agg(F.max("count")).first()[0]
        if max_run_size <= cards_per_task:
            return _seat_in_one_pass(cards, order)
        if iterations >= ceil(max_run_size / cards_per_task):
            return _seat_in_slices(cards, order, cards_per_task)
        earliest_cards = first_per_group(cards, SKU_KEY, order.columns)
        proposals = with_row_number(earliest_cards, order.page_key, order.within_page)
        if proposals.where("position - 1 > cap").isEmpty():
            return proposals.withColumnRenamed("position", "seat").drop("group_rows")
        cutoffs = proposals.where("position - 1 = cap").select(
            *order.page_key, card_position.alias("end")
        )
        cards = (
            null_safe_join(cards, cutoffs, order.page_key, "left")
            .where(isnull("end") | (card_position <= col("end")))
            .drop("end")
        )
        iterations += 1


def _seat_in_slices(
    cards: DataFrame, order: CardOrder, cards_per_task: int
) -> DataFrame:
    """Assign slots one slice at a time. A page that spans slices carries over its unused ``cap``.

    The cards are sorted once and written partitioned by slice, so each step reads only its own
    partition and the slots assigned so far.
    """
    spark = cards.sparkSession
    work_dir = new_workspace_path(spark, "seating")
    numbered = with_row_number(cards, RUN_KEY, order.columns)
    numbered = numbered.withColumn(
        "slice", expr(f"(position - 1) div {cards_per_task}")
    )
    numbered.select(*cards.columns, "slice").write.partitionBy("slice").parquet(
        f"{work_dir}/cards"
    )
    slots = cards.withColumn("seat", lit(None).cast("long")).limit(0)
    slot_paths = []
    for slice_idx in range(numbered.agg(F.max("slice")).first()[0] + 1):
        pending = read_parquet(
            spark, [f"{work_dir}/cards/slice={slice_idx}"], cards.schema
        )
        slots_used = slots.groupBy(*order.page_key).agg(expr("int(count(*)) AS taken"))
        pending = (
            null_safe_join(
                null_safe_join(pending, slots, SKU_KEY, "anti"),
                slots_used,
                order.page_key,
                "left",
            )
            .withColumn("cap", expr("cap - coalesce(taken, 0)"))
            .where("cap >= 0")
            .drop("taken")
        )
        slot_paths.append(f"{work_dir}/seats-{slice_idx}")
        _seat_in_one_pass(pending, order).write.parquet(slot_paths[-1])
        slots = read_parquet(spark, slot_paths, slots.schema)
    return slots
