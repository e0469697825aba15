"""Raise alerts on large price changes and on mismatches between detail pages and search results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.money import to_cents, percent_change
from shelfspark.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    time_bucket,
    utc_day,
    utc_week,
)
from shelfspark.operators.details import extract_detail_facts
from shelfspark.operators.key_filter import prefilter_by_keys
from shelfspark.operators.placement import plan_key_partitions
from shelfspark.operators.relational import (
    null_safe_join,
    filter_without_pushdown,
    broadcast_keys_if_small,
    union_all,
)
from shelfspark.operators.snapshot import ok_rows
from shelfspark.operators.timelines import with_previous_non_null
from shelfspark.sources.incremental import KeyedTable, append_and_fold
from shelfspark.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    OBSERVATION_KEY,
    PRODUCT_KEY,
    STRING,
    extend_schema,
    build_schema,
)
from shelfspark.sources.stored import WriteTransaction, VersionedTable
from shelfspark.sources.workspace import materialize
from shelfspark.streaming.feeds import StreamConfig

MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)
OBSERVATION_KEY_SCHEMA = build_schema(
    retailer=STRING, product_id=STRING, scraped_at=TIMESTAMP
)
PRICE_CHANGES_SCHEMA = extend_schema(
    OBSERVATION_KEY_SCHEMA, previous_at=TIMESTAMP, old_price=DOUBLE, new_price=DOUBLE
)
ALERTS_SCHEMA = extend_schema(PRICE_CHANGES_SCHEMA, change_pct=DOUBLE)
PRICE_OBSERVATIONS_SCHEMA = extend_schema(
    OBSERVATION_KEY_SCHEMA, price=DOUBLE, detail_id=LONG
)
PRICE_MATCHES_SCHEMA = build_schema(
    detail_id=LONG,
    listed_at=TIMESTAMP,
    listed_price=DOUBLE,
    retailer=STRING,
    product_id=STRING,
    detail_price=DOUBLE,
    is_mismatch=BOOLEAN,
)


class PriceAlerts:
    """Alert when a shelf price differs from the previous one by at least ``min_pct`` percent.

    Rows are ordered by event time, so late data can add, update or retract alerts. The job stores
    each pair of consecutive prices, partitioned by the week of the later one. A product's latest
    price is stored as an open-ended pair ending at ``MAX_TIMESTAMP``. Every price that a batch can
    affect therefore starts a pair in the batch's earliest week or later, and older weeks are never
    read. Pairs are recomputed only for the batch's products, and only changed pairs and alerts are
    written.
    """

    def __init__(self, spark: SparkSession, path: str, min_pct: int = 10):
        self.moves = KeyedTable(
            spark, f"{path}/moves", PRICE_CHANGES_SCHEMA, OBSERVATION_KEY, utc_week()
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", ALERTS_SCHEMA, OBSERVATION_KEY, utc_week()
        )
        self.min_pct = min_pct

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``price_history``."""
        history_df = config.read("price_history").select(
            *OBSERVATION_KEY, "status", "base_price"
        )
        return config.start(history_df, self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch. Price pairs are written last so a retry finds the same changes."""
        valid_df = ok_rows(batch_df).where("base_price > 0")
        prices_df = valid_df.select(*OBSERVATION_KEY, "base_price").dropna()
        batch_weeks = self.moves.table.partitions_of(prices_df)
        if not batch_weeks:
            return
        affected_weeks = {
            week for week in self.moves.table.partitions() if week >= min(batch_weeks)
        }
        old_df = materialize(
            self.moves.read(
                affected_weeks, broadcast_keys_if_small(prices_df.select(*PRODUCT_KEY))
            )
        )
        known_df = old_df.selectExpr(
            *PRODUCT_KEY, "previous_at AS scraped_at", "old_price AS base_price"
        )
        new_df = _pair_consecutive_prices(
            known_df.withColumn("known_price", col("base_price")).unionByName(
                prices_df, True
            )
        )
        self.alerts.update(self._jumps(old_df), materialize(self._jumps(new_df)), step)
        self.moves.put(new_df.where("changed"), step)

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()

    def _jumps(self, pairs_df: DataFrame) -> DataFrame:
        old_cents = to_cents("old_price")
        new_cents = to_cents("new_price")
        alerts_df = pairs_df.where(
            F.abs(new_cents - old_cents) * 100 >= old_cents * self.min_pct
        )
        return alerts_df.withColumn(
            "change_pct", percent_change("old_price", "new_price")
        )


def _pair_consecutive_prices(prices_df: DataFrame) -> DataFrame:
    """Pair each price with the product's next price, keeping the highest price per timestamp.

    Prices are never deleted, so a pair is ``changed`` exactly when either price differs from its
    ``known_price``. Time series are split by day only if a product is too large for one task.
    """
    num_partitions, fits_in_task = plan_key_partitions(prices_df, PRODUCT_KEY)
    deduped_df = (
        (
            prices_df.repartition(num_partitions, *PRODUCT_KEY)
            if fits_in_task
            else prices_df
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("base_price").alias("price"), F.max("known_price").alias("known"))
        .selectExpr(
            *OBSERVATION_KEY,
            "struct(scraped_at, price, NOT price <=> known AS fresh) AS quote",
        )
    )
    sentinel = struct(
        lit(MAX_TIMESTAMP).alias("scraped_at"),
        expr("double(NULL) AS price"),
        lit(False).alias("fresh"),
    )
    if fits_in_task:
        next_price = lead("quote").over(
            Window.partitionBy(*PRODUCT_KEY).orderBy("scraped_at")
        )
        pairs_df = deduped_df.withColumns(
            {"old": col("quote"), "new": coalesce(next_price, sentinel)}
        )
    else:
        sentinels_df = (
            prices_df.select(*PRODUCT_KEY)
            .distinct()
            .select("*", lit(MAX_TIMESTAMP), sentinel)
        )
        pairs_df = with_previous_non_null(
            deduped_df.union(sentinels_df), PRODUCT_KEY, ["scraped_at"], "quote"
        )
        pairs_df = pairs_df.where("preceding IS NOT NULL")
        pairs_df = pairs_df.withColumnsRenamed({"preceding": "old", "quote": "new"})
    return pairs_df.selectExpr(
        *PRODUCT_KEY,
        "new.scraped_at AS scraped_at",
        "old.scraped_at AS previous_at",
        "old.price AS old_price",
        "new.price AS new_price",
        "old.fresh OR new.fresh AS changed",
    )


class DetailPriceCheck:
    """Join each detail page to the product's search observations from the preceding ``hours``.

    Either side may arrive first and be arbitrarily late. Both are partitioned by day, and a batch
    is joined only with the days that overlap its join window. Few observations are close in time
    to a detail page, and only those are shuffled for the join. Both the join inputs and the
    matches are deduplicated.
    """

    def __init__(self, spark: SparkSession, path: str, hours: int = 2):
        if not 0 < hours <= 24:
            raise ValueError("hours must lie between 1 and 24")
        self.sightings = VersionedTable(
            spark, f"{path}/sightings", PRICE_OBSERVATIONS_SCHEMA, utc_day()
        )
        self.matches = VersionedTable(
            spark, f"{path}/matches", PRICE_MATCHES_SCHEMA, utc_week("listed_at")
        )
        self.reach_seconds = hours * HOUR_SECONDS

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``detail_pages`` and ``price_history``."""
        observations_df = extract_price_observations(
            config.read("detail_pages"), config.read("price_history")
        )
        return config.start(observations_df, self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch. Observations are written last so a retry finds the same matches."""
        new_df = materialize(batch_df)
        offsets_expr = (
            f"explode(array({-self.reach_seconds}, 0, {self.reach_seconds})) AS shift"
        )
        bounds_df = new_df.selectExpr(
            "unix_seconds(scraped_at) AS second", offsets_expr
        ).selectExpr("timestamp_seconds(second + shift) AS scraped_at")
        old_df = self.sightings.read(self.sightings.partitions_of(bounds_df))
        matches_df = union_all(
            [
                self._match(new_df, old_df.unionByName(new_df)),
                self._match(old_df, new_df),
            ]
        )
        matches_df = materialize(
            matches_df.select(*PRICE_MATCHES_SCHEMA.names).distinct()
        )
        existing_matches_df = self.matches.read(self.matches.partitions_of(matches_df))
        append_and_fold(
            self.matches,
            null_safe_join(
                matches_df, existing_matches_df, PRICE_MATCHES_SCHEMA.names, "anti"
            ),
            step,
        )
        append_and_fold(self.sightings, new_df, step)

    def read(self) -> DataFrame:
        """Return the matches found so far."""
        return self.matches.read()

    def _match(self, pages_df: DataFrame, listings_df: DataFrame) -> DataFrame:
        """Join on product and time bucket, matching each page to its own and the previous bucket."""
        bucket = time_bucket("scraped_at", self.reach_seconds)
        pages_df = pages_df.where("detail_id IS NOT NULL").withColumnRenamed(
            "price", "detail_price"
        )
        listings_df = listings_df.where("detail_id IS NULL").withColumn("slot", bucket)
        listings_df = listings_df.selectExpr(
            *PRODUCT_KEY, "slot", "scraped_at AS listed_at", "price AS listed_price"
        )
        pages_df = pages_df.distinct().withColumn(
            "slot", explode(array(bucket - 1, bucket))
        )
        join_keys = [*PRODUCT_KEY, "slot"]
        max_lag_micros = self.reach_seconds * MICROS_PER_SECOND
        return (
            pages_df.join(
                prefilter_by_keys(listings_df, pages_df.select(*join_keys)).distinct(),
                join_keys,
            )
            .where(
                f"unix_micros(scraped_at) - unix_micros(listed_at) BETWEEN 0 AND {max_lag_micros}"
            )
            .withColumn("is_mismatch", expr("listed_price != detail_price"))
        )


def extract_price_observations(
    detail_pages_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Union shelf prices from detail pages and search results. Only pages have a ``detail_id``."""
    facts_df = extract_detail_facts(detail_pages_df)
    pages_df = facts_df.selectExpr(
        *OBSERVATION_KEY, "shelf_price AS price", "detail_id"
    )
    listings_df = ok_rows(history_df).selectExpr(
        *OBSERVATION_KEY, "base_price AS price"
    )
    return filter_without_pushdown(
        pages_df.unionByName(listings_df, allowMissingColumns=True), "price IS NOT NULL"
    )
