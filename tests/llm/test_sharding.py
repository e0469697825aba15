"""Tests for shard assignment and for the balance and stability of the shard lookup table."""

import re
from collections import Counter

import pytest

from shelfspark.llm import queries
from shelfspark.llm.sharding import (
    SLOTS,
    assign_shards,
    build_shard_lookup,
    write_shards,
)
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import (
    BLANK_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (10, 101), (64, SLOTS)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_shard_lookup(shards, slots))
    assert sorted(slot_counts) == list(range(shards)) and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_shard_lookup(50)
    after = build_shard_lookup(set(range(50)) - {17})
    assert 17 not in after
    assert (
        sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * SLOTS
    )


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_shard_lookup(shards, slots)


def test_assigns_every_row_using_lookup_table(spark):
    rows = [(n, "same", "en", "hot") for n in range(3_000)] + [
        (5, generate_text(1, 100_000)),
        (5, None),
    ]
    rows += [(None, text) for text in BLANK_TEXTS]
    docs = make_documents_df(spark, rows)
    lookup = build_shard_lookup(5, 101)
    sharded_df = assign_shards(docs, 5, 101)
    assert_rows_equal(sharded_df.drop("slot", "shard"), collect_records(docs))
    assignments = collect_tuples(sharded_df, "doc_id", "slot", "shard")
    assert all(shard == lookup[slot] for _, slot, shard in assignments)
    assert len({row for row in assignments if row[0] == 5}) == 1
    assert min(Counter(shard for _, _, shard in assignments).values()) > 500
    assert_rows_equal(
        assign_shards(docs.repartition(7), 5, 101), collect_records(sharded_df)
    )
    assert collect_records(assign_shards(make_documents_df(spark, []), 5, 101)) == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, f"text {n}") for n in range(100)], clashing=False
    )
    write_shards(docs, str(tmp_path / "out"), [3, 8], 101)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=3",
        "shard=8",
    ]
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(written_df, collect_records(assign_shards(docs, [3, 8], 101)))


def test_query_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(queries.shard_placement(spark, small_dir))
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|hashpartitioning", plan
    )
