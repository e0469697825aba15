"""Size partitions by row count, so that per-task sort size stays bounded as the input grows.

Adaptive query execution (AQE) sizes partitions by compressed bytes and never exceeds the session's
shuffle partition count. Price rows compress so well that normally sized partitions exceed task
memory and spill.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfspark.operators.relational import union_all

ROWS_PER_TASK = 400_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for ``row_count`` rows, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // ROWS_PER_TASK))


def split_scan_by_hash(df: DataFrame, num_buckets: int) -> DataFrame:
    """Increase a scan's parallelism by a factor of ``num_buckets`` without a shuffle.

    Row groups are not splittable, so each task reads a whole one and filters to its hash bucket.
    """
    if num_buckets == 1:
        return df
    bucket = pmod(xxhash64(*df.columns), lit(num_buckets))
    return union_all(
        [df.where(bucket == bucket_id) for bucket_id in range(num_buckets)]
    )


def plan_key_partitions(df: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the number of partitions needed and whether each key's rows fit in one partition."""
    total_rows, max_key_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return (
        estimate_num_partitions(df.sparkSession, total_rows or 0),
        (max_key_rows or 0) <= ROWS_PER_TASK,
    )


def aggregate_within_keys(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``group_cols``, with the result partitioned by ``keys``.

    Downstream windows over ``keys`` need no further shuffle. If a key is too large for one
    partition, the rows are aggregated before repartitioning.
    """
    num_partitions, keys_fit = plan_key_partitions(df, keys)
    if keys_fit:
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys, *group_cols)
            .agg(*aggregates)
        )
    return (
        df.groupBy(*keys, *group_cols)
        .agg(*aggregates)
        .repartition(num_partitions, *keys)
    )
