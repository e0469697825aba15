"""Incrementally maintain the report's three result tables and the fetch statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.times import utc_day
from shelfspark.jobs.derived import LatestRecords, StoredTrend
from shelfspark.operators.collection import fetch_health
from shelfspark.operators.relational import upserted
from shelfspark.operators.snapshot import (
    SNAPSHOT_VALUE_COLUMNS,
    comparable_rows,
    ok_rows,
)
from shelfspark.operators.spread import sugar_class_aggs, compute_spread_from_totals
from shelfspark.sources.incremental import RunningTotals
from shelfspark.sources.report import SLICES
from shelfspark.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    FORMAT_KEY,
    TIMESTAMP,
    INT,
    LONG,
    PRODUCT_KEY,
    STRING,
    build_schema,
)
from shelfspark.sources.stored import WriteTransaction, VersionedTable
from shelfspark.sources.workspace import materialize
from shelfspark.streaming.feeds import StreamConfig

TREND_INPUT_COLUMNS = [
    "scraped_at",
    "status",
    "is_flavoured",
    "variant",
    "pack",
    "pack_count",
    "base_price",
    "unit_price",
]
FORMAT_TOTALS_SCHEMA = build_schema(
    pack=STRING,
    container=STRING,
    pack_count=INT,
    full_products=LONG,
    zero_products=LONG,
    full_cents=DOUBLE,
    zero_cents=DOUBLE,
)
FETCH_HEALTH_SCHEMA = build_schema(
    retailer=STRING,
    hour_start=TIMESTAMP,
    pages=LONG,
    good_pages=LONG,
    blocked_pages=LONG,
    late_pages=LONG,
    is_down=BOOLEAN,
)


class LatestPrices:
    """Maintain the latest observation per product. Late data never overwrites a newer row."""

    def __init__(self, spark: SparkSession, path: str):
        self.products = LatestRecords(spark, path, ok_rows)

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``price_history``."""
        return config.start(config.read("price_history"), self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch of history rows."""
        _, latest_df = self.products.changes(batch_df)
        self.products.add(latest_df, step)

    def read(self) -> DataFrame:
        """Return the latest observation for each product."""
        return self.products.read().select(*PRODUCT_KEY, *SNAPSHOT_VALUE_COLUMNS)


class SugarSpread:
    """Maintain the sugar tax spread per pack format, publishing it after each batch.

    Each format has running totals. A batch subtracts the rows it supersedes and adds its own.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.products = LatestRecords(spark, f"{path}/products", comparable_rows)
        self.totals = RunningTotals(
            spark, f"{path}/totals", FORMAT_TOTALS_SCHEMA, FORMAT_KEY
        )
        self.spread = VersionedTable(
            spark, f"{path}/spread", SLICES["sugar_tax_spread"]
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``price_history``."""
        return config.start(config.read("price_history"), self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch, writing totals before products so a retry finds the same changes."""
        superseded_df, latest_df = self.products.changes(batch_df)
        removed_df, added_df = (
            df.groupBy(FORMAT_KEY).agg(*sugar_class_aggs())
            for df in (superseded_df, latest_df)
        )
        negated_exprs = [
            name if name in FORMAT_KEY else f"-{name}" for name in removed_df.columns
        ]
        self.totals.add(added_df.union(removed_df.selectExpr(*negated_exprs)), step)
        self.products.add(latest_df, step)
        self.spread.replace(compute_spread_from_totals(self.totals.read()), step=step)

    def read(self) -> DataFrame:
        """Return the most recently published spread."""
        return self.spread.read()


class DailyTrend:
    """Maintain the daily price trend. Late rows are aggregated by their event date."""

    def __init__(self, spark: SparkSession, path: str):
        self.trend = StoredTrend(spark, path)

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``price_history``."""
        return config.start(
            config.read("price_history").select(*TREND_INPUT_COLUMNS), self.store
        )

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch of history rows."""
        self.trend.update(batch_df, step)

    def read(self) -> DataFrame:
        """Return the current trend, including the day still in progress."""
        return self.trend.read().drop("observations")


class FetchHealth:
    """Maintain fetch statistics per retailer and hour.

    The counts are small enough for Spark's state store, at one row per retailer and hour. With a
    ``watermark``, such as ``"14 days"``, older hours are evicted and their late pages are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, watermark: str | None = None):
        day = utc_day("hour_start")
        self.hours = VersionedTable(
            spark, path, FETCH_HEALTH_SCHEMA, day, tiny_partitions=True
        )
        self.watermark = watermark

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``listing_pages``."""
        pages_df = config.read("listing_pages")
        if self.watermark:
            pages_df = pages_df.withWatermark("scraped_at", self.watermark)
        return config.start(fetch_health(pages_df), self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Upsert the hourly counts that changed in a micro-batch."""
        upsert_by_hour = partial(upserted, keys=["retailer", "hour_start"])
        self.hours.merge(materialize(batch_df), upsert_by_hour, step)

    def read(self) -> DataFrame:
        """Return the statistics for all hours, including those still in progress."""
        return self.hours.read()
