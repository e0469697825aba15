"""Deduplicate the history to the latest row per product, overall or per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, unix_date

from shelfspark.functions.times import utc_day
from shelfspark.operators.key_filter import prefilter_by_keys, split_possible_duplicates
from shelfspark.operators.placement import (
    estimate_num_partitions,
    aggregate_within_keys,
)
from shelfspark.operators.relational import first_per_group
from shelfspark.sources.schemas import HISTORY_SCHEMA, PRODUCT_KEY

IS_OK = "status = 'OK'"
IS_COMPARABLE = "NOT is_flavoured AND unit_price IS NOT NULL"
SNAPSHOT_VALUE_COLUMNS = [
    "brand",
    "variant",
    "pack",
    "pack_count",
    "container",
    "sugar_class",
    "base_price",
    "unit_price",
    "total_litres",
    "is_flavoured",
    "clubcard_price_text",
    "scraped_at",
]
HISTORY_VALUE_COLUMNS = [
    name for name in HISTORY_SCHEMA.names if name not in PRODUCT_KEY
]


def ok_rows(history: DataFrame) -> DataFrame:
    """Return the successful observations, excluding page failure records."""
    return history.where(IS_OK)


def filter_unflavoured(history: DataFrame) -> DataFrame:
    """Return the observations that are known to be unflavoured."""
    return history.where(f"{IS_OK} AND NOT is_flavoured")


def comparable_rows(history: DataFrame) -> DataFrame:
    """Return the unflavoured observations that have a price per litre."""
    return ok_rows(history).where(IS_COMPARABLE)


def newest_rows(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the key and value columns of the latest row in each group.

    Ties are broken by the history columns in schema order, descending with nulls last, so the
    result is deterministic. Columns after the last requested one cannot affect the result and
    are not read.
    """
    sort_columns = HISTORY_SCHEMA.names[
        : max(map(HISTORY_SCHEMA.names.index, values)) + 1
    ]
    order = [desc(name) for name in sort_columns if name not in keys]
    return first_per_group(rows, keys, order).select(*keys, *values)


def get_latest_mostly_unique(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute `newest_rows` for mostly unique keys. Unique rows skip the sort and shuffle."""
    unique_rows, possible_duplicates = split_possible_duplicates(rows, keys)
    return unique_rows.select(*keys, *values).union(
        newest_rows(possible_duplicates, keys, values)
    )


def newest_of_many(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    last_moments: DataFrame | None = None,
) -> DataFrame:
    """Compute `newest_rows` for large groups, filtering out older rows before the sort and shuffle.

    ``last_moments`` holds each group's latest timestamp. If omitted, it is computed by an initial
    scan of only the key and timestamp columns.
    """
    if last_moments is None:
        last_moments = rows.groupBy(*keys).agg(F.max("scraped_at").alias("scraped_at"))
    return newest_rows(prefilter_by_keys(rows, last_moments), keys, values)


def get_latest_per_product(
    rows: DataFrame,
    values: Sequence[str] = HISTORY_VALUE_COLUMNS,
    reduced: bool = False,
) -> DataFrame:
    """Return the latest row for each product.

    Set ``reduced`` if the input already has about one row per product. It is then ranked in a
    single scan, since a timestamp prefilter would drop few rows. The result is the same either way.
    """
    deduplicate = newest_rows if reduced else newest_of_many
    return deduplicate(rows, PRODUCT_KEY, values)


def get_latest_per_day(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the latest row for each product and UTC ``date``."""
    return get_latest_mostly_unique(
        rows.withColumn("date", utc_day()), [*PRODUCT_KEY, "date"], values
    )


def build_daily_timelines(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return `get_latest_per_day` in bounded-size partitions keyed for `product_date_window`."""
    num_partitions = estimate_num_partitions(rows.sparkSession, rows.count())
    return get_latest_per_day(rows, values).repartition(num_partitions, *PRODUCT_KEY)


def get_current_snapshot(
    history: DataFrame,
    values: Sequence[str] = SNAPSHOT_VALUE_COLUMNS,
    reduced: bool = False,
) -> DataFrame:
    """Return the latest observation of every product in the history, unsorted."""
    return get_latest_per_product(ok_rows(history), values, reduced)


def snapshot_sort_order() -> list[Column]:
    """Return the sort order of the published snapshot: sugar class, then price per litre."""
    return [
        asc_nulls_last(name) for name in ("sugar_class", "unit_price", *PRODUCT_KEY)
    ]


def latest_prices(history: DataFrame) -> DataFrame:
    """Return the current snapshot, sorted for publishing."""
    return get_current_snapshot(history).orderBy(*snapshot_sort_order())


def closing_price_agg() -> Column:
    """Aggregate to the latest positive shelf price and its timestamp; ties take the highest price."""
    return expr("max(CASE WHEN base_price > 0 THEN struct(scraped_at, base_price) END)")


def closing_prices(quotes: DataFrame) -> DataFrame:
    """Return the last positive ``base_price`` and its ``scraped_at`` per product and UTC ``date``."""
    priced = quotes.where("base_price > 0").withColumn("date", utc_day())
    closing = aggregate_within_keys(
        priced, PRODUCT_KEY, ["date"], closing_price_agg().alias("quote")
    )
    return closing.select(*PRODUCT_KEY, "date", "quote.*")


def get_daily_prices(history: DataFrame) -> DataFrame:
    """Return each product's closing shelf price for every day with an observed price."""
    return closing_prices(ok_rows(history))


def product_date_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date, with range frames in days.

    Use it only after deduplicating to one row per product and day, which bounds partition size.
    """
    return Window.partitionBy(*PRODUCT_KEY).orderBy(unix_date("date"))
