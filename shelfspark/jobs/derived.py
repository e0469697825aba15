"""Tables derived from the history and updated incrementally, without rescanning it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, trunc

from shelfspark.functions.times import utc_day, utc_week
from shelfspark.operators.price_moves import merge_adjacent_spells, build_price_spells
from shelfspark.operators.relational import (
    first_per_group,
    broadcast_keys_if_small,
    upserted,
)
from shelfspark.operators.snapshot import (
    HISTORY_VALUE_COLUMNS,
    SNAPSHOT_VALUE_COLUMNS,
    closing_prices,
    get_current_snapshot,
    get_daily_prices,
    get_latest_per_product,
    newest_rows,
)
from shelfspark.operators.trend import add_totals, compute_trend_means, trend_totals
from shelfspark.sources.incremental import KeyedTable, append_and_fold
from shelfspark.sources.schemas import (
    DATE,
    DOUBLE,
    HISTORY_SCHEMA,
    INT,
    LONG,
    OBSERVATION_KEY,
    PRODUCT_KEY,
    STRING,
    select_fields,
    build_schema,
)
from shelfspark.sources.stored import WriteTransaction, VersionedTable, retailer_bucket
from shelfspark.sources.workspace import materialize

SNAPSHOT = select_fields(HISTORY_SCHEMA, *PRODUCT_KEY, *SNAPSHOT_VALUE_COLUMNS)
CLOSING_PRICES = select_fields(HISTORY_SCHEMA, *OBSERVATION_KEY, "base_price")
TREND_TOTALS = build_schema(
    date=DATE,
    variant=STRING,
    pack=STRING,
    pack_count=INT,
    observations=LONG,
    base_cents=DOUBLE,
    base_prices=LONG,
    unit_cents=DOUBLE,
    unit_prices=LONG,
)
SPELLS = build_schema(
    retailer=STRING,
    product_id=STRING,
    valid_from=DATE,
    valid_to=DATE,
    last_seen=DATE,
    base_price=DOUBLE,
    days_observed=LONG,
)


class StoredShelf:
    """Snapshot table holding the current price of every product."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SNAPSHOT, retailer_bucket())

    def read(self) -> DataFrame:
        """Return one row per product."""
        return self.table.read()

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild the table from the full history."""
        self.table.replace(get_current_snapshot(history))

    def update(self, records: DataFrame) -> DataFrame:
        """Upsert accepted records and return the ``action`` taken for each product.

        A record with the same timestamp as the stored row is a correction and overwrites it.
        Older records are ignored.
        """
        latest = first_per_group(
            records, PRODUCT_KEY, [desc("scraped_at"), desc("record_id")]
        )
        latest = materialize(latest.select(*SNAPSHOT.names))
        buckets = self.table.partitions_of(latest)
        existing = self.table.read(buckets)
        action = """CASE WHEN stored_at IS NULL THEN 'inserted'
            WHEN scraped_at >= stored_at THEN 'updated' ELSE 'ignored' END AS action"""
        candidates = latest.join(
            existing.selectExpr(*PRODUCT_KEY, "scraped_at AS stored_at"),
            PRODUCT_KEY,
            "left",
        ).selectExpr(*SNAPSHOT.names, action)
        upserts = candidates.where("action != 'ignored'").drop("action")
        self.table.replace(upserted(existing, upserts, PRODUCT_KEY), buckets)
        return candidates.select(*PRODUCT_KEY, "action")


class LatestRecords:
    """Table of each product's latest history row among those that pass ``row_filter``.

    Full rows are stored so that ties are broken the same way across loads as within a load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_filter: Callable[[DataFrame], DataFrame],
    ):
        self.table = VersionedTable(spark, path, HISTORY_SCHEMA, retailer_bucket())
        self._choose = row_filter

    def read(self) -> DataFrame:
        """Return one row per product."""
        return self._settled(self.table.read())

    def changes(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows superseded by ``records`` and the rows to upsert.

        A late-arriving older row never replaces a newer one.
        """
        incoming = materialize(get_latest_per_product(self._choose(records)))
        existing = self.table.read(self.table.partitions_of(incoming))
        existing = existing.join(
            broadcast_keys_if_small(incoming.select(*PRODUCT_KEY)), PRODUCT_KEY, "semi"
        )
        existing = materialize(self._settled(existing))
        upserts = materialize(
            self._settled(existing.union(incoming)).subtract(existing)
        )
        return existing.join(upserts, PRODUCT_KEY, "semi"), upserts

    def add(self, upserts: DataFrame, step: WriteTransaction | None = None) -> None:
        """Write only the upserts returned by `changes`."""
        append_and_fold(self.table, upserts, step, self._settled)

    def _settled(self, candidates: DataFrame) -> DataFrame:
        """Return the latest row per product. Candidates are too few to justify a second scan."""
        return newest_rows(candidates, PRODUCT_KEY, HISTORY_VALUE_COLUMNS)


class StoredTrend:
    """Daily price trend, stored as totals partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, TREND_TOTALS, col("date"), tiny_partitions=True
        )

    def read(self) -> DataFrame:
        """Return the mean prices and their observation counts."""
        return compute_trend_means(self.table.read())

    def rebuild(self, history: DataFrame, step: WriteTransaction | None = None) -> None:
        """Rebuild the table from the full history."""
        self.table.replace(trend_totals(history), step=step)

    def update(
        self, records: DataFrame, step: WriteTransaction | None = None
    ) -> DataFrame:
        """Merge observations, including any late arrivals, and return the rewritten dates."""
        totals = materialize(trend_totals(records))
        self.table.merge(totals, add_totals, step)
        return totals.select("date").distinct()


class StoredSpells:
    """Table of price spells, the intervals during which each shelf price was valid.

    A late-arriving record can split a spell, and the spell does not record how many observed days
    fall on each side. Daily closing prices are therefore stored alongside the spells.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.prices = VersionedTable(
            spark, f"{path}/prices", CLOSING_PRICES, utc_week()
        )
        keys = [*PRODUCT_KEY, "valid_from"]
        self.spells = KeyedTable(
            spark, f"{path}/spells", SPELLS, keys, retailer_bucket()
        )

    def read(self) -> DataFrame:
        """Return one row per spell."""
        return self.spells.read()

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild both tables from the full history."""
        self.prices.replace(get_daily_prices(history))
        self.spells.rebuild(
            build_price_spells(self.prices.read().withColumn("date", utc_day()))
        )

    def update(self, records: DataFrame) -> DataFrame:
        """Merge observations and return the products whose spells were recomputed.

        Each product is recomputed from the spell containing its earliest new date. The preceding
        spell is included as one row, so older prices are not read. Only changed spells are written.
        The merge is idempotent, so an interrupted update is safe to retry.
        """
        new_prices = materialize(get_daily_prices(records))
        append_and_fold(self.prices, new_prices, fold=closing_prices)
        products = broadcast_keys_if_small(new_prices.select(*PRODUCT_KEY))
        spells = materialize(
            self.spells.read(self.spells.table.partitions_of(products), products)
        )
        start_dates = materialize(
            new_prices.groupBy(*PRODUCT_KEY)
            .agg(F.min("date").alias("first"))
            .join(spells, PRODUCT_KEY, "left")
            .groupBy(*PRODUCT_KEY)
            .agg(
                expr(
                    "min(if(last_seen >= first, least(first, valid_from), first)) AS start"
                )
            )
        )
        first_week = str(start_dates.agg(trunc(F.min("start"), "week")).first()[0])
        prices = self.prices.read(
            {week for week in self.prices.partitions() if week >= first_week}
        )
        prices = prices.join(broadcast_keys_if_small(start_dates), PRODUCT_KEY).where(
            utc_day() >= col("start")
        )
        recomputed = build_price_spells(closing_prices(prices))
        existing = spells.join(start_dates, PRODUCT_KEY).where(
            "coalesce(valid_to >= start, true)"
        )
        preceding = existing.where("last_seen < start").select(*recomputed.columns)
        self.spells.update(
            existing, materialize(merge_adjacent_spells(recomputed.union(preceding)))
        )
        return products
