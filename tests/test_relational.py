"""Test relational helpers against plain Python, with a skewed key spanning several partitions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from shelfspark.operators import relational, timelines
from tests.brute_force import group_by
from tests.building import at
from tests.comparing import assert_rows_equal, collect_tuples


@pytest.fixture
def rows(as_on_a_cluster) -> list[dict]:
    rng = random.Random(2)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, str(rng.randrange(20))]),
            "time": at(rng.randrange(30), rng.randrange(24)),
            "value": rng.choice([None, None, None, row_id]),
        }
        for row_id in range(600)
    ]


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)


def test_first_per_group(spark, rows):
    expected = [group[-1] for group in group_by(rows, "key").values()]
    assert_rows_equal(
        relational.first_per_group(table(spark, rows), ["key"], [desc("id")]), expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, rows, keys):
    expected = [
        row | {"position": position, "group_rows": len(group)}
        for group in group_by(rows, *keys).values()
        for position, row in enumerate(
            sorted(group, key=lambda r: (r["time"], -r["id"])), 1
        )
    ]
    actual_df = relational.with_row_number(
        table(spark, rows), keys, ["time", desc("id")]
    )
    assert_rows_equal(actual_df, expected)


def test_previous_non_null_carries_across_time_buckets(spark, rows):
    rows = [row for row in rows if row["key"]]
    expected = []
    for group in group_by(rows, "key").values():
        last_non_null = None
        for row in sorted(group, key=lambda r: (r["time"], r["id"])):
            expected.append(row | {"preceding": last_non_null})
            last_non_null = last_non_null if row["value"] is None else row["value"]
    actual_df = timelines.with_previous_non_null(
        table(spark, rows), ["key"], ["time", "id"], "value"
    )
    assert_rows_equal(actual_df, expected)


def test_null_safe_join_matches_null_keys(spark, rows):
    left_df = table(spark, rows)
    joined_df = relational.null_safe_join(
        left_df, left_df.groupBy("key").count(), ["key"]
    )
    groups = group_by(rows, "key")
    assert_rows_equal(
        joined_df, [row | {"count": len(groups[(row["key"],)])} for row in rows]
    )


def test_filter_without_pushdown_treats_null_as_false(spark, rows):
    filtered_df = relational.filter_without_pushdown(table(spark, rows), "value > 300")
    assert sorted(collect_tuples(filtered_df, "id")) == [
        (r["id"],) for r in rows if (r["value"] or 0) > 300
    ]


def test_null_safe_join_supports_aqe_skew_join(
    spark, as_on_a_cluster, settings, capsys
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    left_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "hash(id)"
    )
    joined_df = relational.null_safe_join(
        left_df, left_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.toArrow()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
