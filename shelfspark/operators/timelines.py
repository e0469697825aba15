"""Previous-value lookups and as-of joins that avoid sorting a key's full history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from shelfspark.functions.times import DAY_SECONDS, time_bucket
from shelfspark.operators.placement import estimate_num_partitions
from shelfspark.operators.relational import first_per_group, null_safe_join
from shelfspark.sources.workspace import materialize


def with_previous_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``preceding``: the last non-null ``value_col`` among earlier rows with the same key.

    ``order_by`` must start with a timestamp column. Each key's rows are split into time buckets that
    are processed in parallel, and each bucket's last non-null value is carried into later buckets.
    """
    bucket_key = [*keys, "_slot"]
    bucketed = rows.withColumn("_slot", time_bucket(order_by[0], bucket_seconds))

    def previous_non_null(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    opening_values = (
        bucketed.groupBy(*bucket_key)
        .agg(
            max_by(value_col, when(isnotnull(value_col), struct(*order_by))).alias(
                "closing"
            )
        )
        .select(
            *bucket_key, previous_non_null("closing", keys, ["_slot"]).alias("_opening")
        )
    )
    return (
        bucketed.withColumn(
            "preceding", previous_non_null(value_col, bucket_key, order_by)
        )
        .join(opening_values, bucket_key)
        .withColumn("preceding", coalesce("preceding", "_opening"))
        .drop("_slot", "_opening")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest event at or before each row's ``time_col``, or null.

    Events must be unique by key and time, with non-null values. Each day's last event is
    forward-filled as the opening value of later days, within the key's date range in ``rows``, so
    each key and day can be processed independently. Rows are shuffled once and ordered by UTC day.
    """
    day = time_bucket(time_col, DAY_SECONDS)
    day_key = ["_day", *keys]
    events = materialize(
        events.select(*keys, time_col, value_col, day.alias("_day")).dropna(
            subset=time_col
        )
    )
    range_aggs = [
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
        count("*").alias("_rows"),
    ]
    day_ranges = materialize(rows.groupBy(*keys).agg(*range_aggs))
    closing_events = first_per_group(events, day_key, [desc(time_col)]).withColumn(
        "_next", lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    )
    fill_bounds = {
        "_first": expr("greatest(_day + 1, _first)"),
        "_last": least("_next", "_last"),
    }
    fill_ranges = (
        null_safe_join(closing_events, day_ranges, keys)
        .withColumns(fill_bounds)
        .where("_first <= _last")
    )
    fill_days = explode(sequence("_first", "_last")).alias("_day")
    opening_events = fill_ranges.select(*keys, time_col, value_col, fill_days)

    num_partitions = estimate_num_partitions(
        rows.sparkSession, day_ranges.agg(F.sum("_rows")).first()[0] or 0
    )
    window = Window.partitionBy(*day_key).orderBy(time_col, asc_nulls_first("_asks"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumns({"_day": day, "_asks": lit(True)})
        .unionByName(events.unionByName(opening_events), allowMissingColumns=True)
        .repartitionByRange(num_partitions, *day_key)
        .withColumn(value_col, last(value_col, True).over(window))
        .where("_asks")
        .drop("_day", "_asks")
    )
