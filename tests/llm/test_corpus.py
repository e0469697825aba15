"""Tests for the corpus helpers shared by the operators."""

from collections import Counter

from pyspark.sql.functions import lit

from shelfspark.llm.corpus import broadcast_if_small, sample_per_label
from tests.comparing import collect_tuples
from tests.llm.building import get_physical_plan


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    labels_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'hot') AS label"
    )
    dirty_rows = [(None, "rare"), (0, "rare"), (1, None), (2, "disputed")]
    labels_df = labels_df.union(
        spark.createDataFrame(dirty_rows, labels_df.schema.toNullable())
    )
    sample = sorted(collect_tuples(sample_per_label(labels_df, "label", 100)))
    assert Counter(label for _, label in sample) == {"rare": 6, "hot": 100}
    assert sample == sorted(
        collect_tuples(sample_per_label(labels_df.repartition(7), "label", 100))
    )


def test_broadcasts_only_when_row_count_is_within_limit(spark, as_on_a_cluster):
    ids_df = spark.range(10).withColumn("more", lit(1))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(99).join(broadcast_if_small(ids_df, limit=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(99).join(broadcast_if_small(ids_df, limit=9), "id")
    )
