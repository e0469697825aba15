"""Ingest streams of listing pages and incoming records into the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.times import utc_day
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.jobs.loads import (
    ingest_records,
    quarantine_table,
    replace_runs_incrementally,
)
from shelfspark.operators.admission import cap_per_page, filter_eligible_cards
from shelfspark.operators.cards import PAGE_COLUMNS, extract_cards
from shelfspark.operators.page_cap import LANDED_ORDER
from shelfspark.operators.records import build_observations
from shelfspark.operators.relational import broadcast_keys_if_small
from shelfspark.sources.incremental import append_and_fold
from shelfspark.sources.schemas import (
    DOUBLE,
    HISTORY_SCHEMA,
    INPUT_SCHEMAS,
    INT,
    LONG,
    RUN_KEY,
    STRING,
    select_fields,
    extend_schema,
)
from shelfspark.sources.stored import (
    RETAILER_BUCKETS,
    WriteTransaction,
    VersionedTable,
    history_table,
    retailer_bucket,
)
from shelfspark.sources.tables import repartition_small_scan, read_catalog
from shelfspark.sources.workspace import materialize
from shelfspark.streaming.feeds import StreamConfig

NUM_RUN_BUCKETS = 1024
ELIGIBLE_CARDS_SCHEMA = extend_schema(
    select_fields(INPUT_SCHEMAS["listing_pages"], *PAGE_COLUMNS),
    card_pos=INT,
    sku=STRING,
    raw_text=STRING,
    brand=STRING,
    promo=STRING,
    url=STRING,
    base_price=DOUBLE,
)
RECEIPTS_SCHEMA = select_fields(
    INPUT_SCHEMAS["incoming_records"], "record_id", "received_at"
)


class PageIngest:
    """Ingest listing pages into the history, producing the same result as the daily job.

    Page order determines which card is kept, so a late page can change a run that is already
    stored. Each page is parsed once and its eligible cards are persisted. Each batch then
    recomputes the affected runs from those cards and writes the differences to the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog_dir: str,
        history_path: str,
        state_path: str,
        rules: TitleRules = DEFAULT_RULES,
    ):
        self.catalog_dir, self.rules = catalog_dir, rules
        self.history = history_table(spark, history_path)
        run_bucket = pmod(xxhash64("run_id"), lit(NUM_RUN_BUCKETS))
        bucket = run_bucket * RETAILER_BUCKETS + retailer_bucket()
        self.cards = VersionedTable(
            spark, f"{state_path}/cards", ELIGIBLE_CARDS_SCHEMA, bucket
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``listing_pages``."""
        return config.start(config.read("listing_pages"), self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch of listing pages."""
        catalog = read_catalog(self.history.spark, self.catalog_dir)
        new_cards_df = materialize(
            filter_eligible_cards(
                extract_cards(repartition_small_scan(batch_df)), catalog.allowed_brands
            )
        )
        append_and_fold(self.cards, new_cards_df, step)
        runs_df = broadcast_keys_if_small(new_cards_df.select(*RUN_KEY))
        cards_df = self.cards.read(self.cards.partitions_of(new_cards_df)).join(
            runs_df, RUN_KEY, "semi"
        )
        cards_df = materialize(cards_df)
        capped_df = cap_per_page(cards_df, catalog.retailers, LANDED_ORDER)
        records_df = build_observations(capped_df, catalog.retailers, rules=self.rules)
        # A run's cards identify the daily history partitions that can contain its rows.
        replace_runs_incrementally(
            records_df,
            runs_df,
            self.history.partitions_of(cards_df),
            self.history,
            step,
        )

    def read(self) -> DataFrame:
        """Return the current price history."""
        return self.history.read()


class RecordIngest:
    """Write each incoming record exactly once, to either the history or the quarantine table.

    All deliveries of a record share its ``received_at``. The receipts table tracks processed IDs
    and is partitioned by that day, so duplicates are detected however late they arrive, without
    scanning other days. Stored rows keep their ``record_id`` in an extra column that other readers
    ignore.
    """

    def __init__(self, spark: SparkSession, history_path: str, state_path: str):
        self.history = VersionedTable(
            spark,
            history_path,
            extend_schema(HISTORY_SCHEMA, record_id=LONG),
            utc_day(),
        )
        self.quarantine = quarantine_table(spark, f"{state_path}/quarantine")
        day_received = utc_day("received_at")
        self.receipts = VersionedTable(
            spark, f"{state_path}/receipts", RECEIPTS_SCHEMA, day_received
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start streaming from ``incoming_records``."""
        return config.start(config.read("incoming_records"), self.store)

    def store(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Process a micro-batch. Receipts are written last so a retry finds the same new records."""
        receipts_df = self.receipts.read(self.receipts.partitions_of(batch_df))
        new_df = batch_df.dropDuplicates(["record_id"]).join(
            receipts_df, "record_id", "anti"
        )
        new_df = materialize(new_df)
        ingest_records(
            repartition_small_scan(new_df), self.history, self.quarantine, step
        )
        append_and_fold(self.receipts, new_df, step)

    def read(self) -> DataFrame:
        """Return each record's validation result and, if it was accepted, its stored values."""
        value_cols = ["retailer", "product_id", "scraped_at", "base_price"]
        ingested_df = self.history.read().where("record_id IS NOT NULL")
        accepted_df = ingested_df.selectExpr(
            "record_id", "run_id", "'accepted' AS verdict", *value_cols
        )
        rejected_df = self.quarantine.read().select("record_id", "run_id", "verdict")
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
