"""Compute the daily trend: mean shelf price and price per litre by day, variant and pack.

Means are not additive, so stored trends keep sums and counts that can be merged incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from shelfspark.functions.money import to_cents, mean_price_from_cents
from shelfspark.functions.times import utc_day
from shelfspark.operators.snapshot import filter_unflavoured
from shelfspark.sources.schemas import TREND_KEY

TOTAL_COLUMNS = [
    "observations",
    "base_cents",
    "base_prices",
    "unit_cents",
    "unit_prices",
]


def trend_totals(history: DataFrame) -> DataFrame:
    """Aggregate unflavoured observations into counts and price sums per trend key."""
    return (
        filter_unflavoured(history)
        .withColumn("date", utc_day())
        .groupBy(*TREND_KEY)
        .agg(
            count("*").alias("observations"),
            F.sum(to_cents("base_price")).alias("base_cents"),
            count("base_price").alias("base_prices"),
            F.sum(to_cents("unit_price")).alias("unit_cents"),
            count("unit_price").alias("unit_prices"),
        )
    )


def add_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two sets of totals by summing them per trend key."""
    sums = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    return totals.unionByName(more).groupBy(*TREND_KEY).agg(*sums)


def compute_trend_means(totals: DataFrame) -> DataFrame:
    """Return the unrounded mean prices and observation count per trend key."""
    return totals.select(
        *TREND_KEY,
        mean_price_from_cents("base_cents", "base_prices").alias("base_price"),
        mean_price_from_cents("unit_cents", "unit_prices").alias("price_per_litre"),
        "observations",
    )


def trend_sort_order() -> list[Column]:
    """Return the sort order of the published trend."""
    return [asc_nulls_last(name) for name in TREND_KEY]


def compute_trend_points(history: DataFrame) -> DataFrame:
    """Compute the daily trend from the history, unsorted."""
    return compute_trend_means(trend_totals(history)).drop("observations")


def daily_trend(history: DataFrame) -> DataFrame:
    """Compute the daily trend from the history, sorted for publishing."""
    return compute_trend_points(history).orderBy(*trend_sort_order())
