"""General-purpose DataFrame operations that stay parallel under key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfspark.functions.columns import ColumnOrName
from shelfspark.sources.workspace import materialize

MAX_BROADCAST_KEYS = 200_000


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``.

    Spark also applies the rank limit before the shuffle, so a skewed key shuffles one row per task.
    The leading hash lets both sorts compare groups by a single number instead of by string keys.
    """
    rank = row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that nulls match as they do in ``groupBy``.

    Also use this to join group totals back to their rows. Each side then gets its own shuffle,
    which is the plan shape that adaptive query execution (AQE) needs to split a skewed key.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(f"{keys_match} AND ({also})"), how
    )
    return joined.drop(*right_aliases.values())


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys that have more than ``limit`` rows, or None if there are none."""
    skewed_keys = df.groupBy(*keys).count().where(col("count") > limit).select(*keys)
    return None if skewed_keys.isEmpty() else broadcast_keys_if_small(skewed_keys)


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Return distinct keys for filtering a large table, with a broadcast hint if there are few.

    Spark estimates their size from the source table and would otherwise shuffle the large table.
    """
    keys = materialize(keys.distinct())
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of a step with high row fan-out.

    AQE sizes partitions by input size and would otherwise run such a step in very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def upserted(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted, replacing any rows that match on ``keys``."""
    return null_safe_join(stored, changes.select(*keys), keys, "anti").unionByName(
        changes
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on computed columns without predicate pushdown, so they are evaluated only once.

    Spark pushes filters below projections, inlining the full expression for every column reference,
    which repeats expensive text parsing. Filters are never pushed past a non-deterministic column,
    so the one added here is a barrier for this filter and all downstream ones.
    """
    with_barrier = df.withColumn("_fence", spark_partition_id())
    return with_barrier.where(f"_fence >= 0 AND ({condition})").drop("_fence")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame."""
    return df.agg(aggregate).scalar()


def with_id(df: DataFrame) -> DataFrame:
    """Add a unique numeric ``id``. The result is materialised to keep IDs stable across retries."""
    return materialize(df.withColumn("id", monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_rows``, its size.

    A ranking window would sort each group in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and a window over the partition sizes computes the offsets. If
    ``keys`` is empty, all rows form one group.
    """
    numbered = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_slice": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        numbered.groupBy("_group", "_slice")
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - size - first_serial AS _offset",
            "sum(size) OVER (PARTITION BY _group) AS group_rows",
        )
    )
    return (
        numbered.join(offsets, ["_group", "_slice"])
        .withColumn("position", expr("_serial + _offset + 1"))
        .drop("_group", "_slice", "_serial", "_offset")
    )
