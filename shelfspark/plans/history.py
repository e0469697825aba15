"""Queries that inspect the price history or preview a job's effect on it.

Jobs run against a copy of ``price_history`` stored in the workspace, and their results are read
back from there. To run a job against a production history table, call it from ``shelfspark.jobs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfspark.functions.times import format_iso_timestamp, midnight_epoch, utc_day
from shelfspark.jobs import (
    audit_trail,
    loads,
    maintenance,
    price_facts,
    publishing,
    refresh,
)
from shelfspark.jobs.derived import StoredShelf, StoredSpells, StoredTrend
from shelfspark.operators import payloads, quality, snapshot
from shelfspark.operators.dashboard import flatten_report
from shelfspark.operators.relational import filter_without_pushdown, scalar_aggregate
from shelfspark.sources.report import read_report
from shelfspark.sources.schemas import (
    HISTORY_SCHEMA,
    OBSERVATION_KEY,
    PRODUCT_KEY,
    RECORD_SCHEMA,
    RUN_KEY,
)
from shelfspark.sources.stored import VersionedTable, history_table
from shelfspark.sources.tables import (
    conform_to_schema,
    read_catalog,
    read_validated_table,
    read_for_parsing,
    read_history,
    read_with_small_splits,
    read_table,
    read_tables,
)
from shelfspark.sources.workspace import materialize, new_workspace_path


def _create_history_table(spark: SparkSession) -> VersionedTable:
    return history_table(spark, new_workspace_path(spark, "history"))


def create_history_copy(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a versioned history table in the workspace, seeded from ``price_history``."""
    history = _create_history_table(spark)
    history.load(read_with_small_splits(spark, data_dir, "price_history"), note="copy")
    return history


def _read_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "incoming_records")


def _read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.get_accepted_records(_read_incoming_records(spark, data_dir))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history after validating its schema."""
    return read_validated_table(spark, data_dir, "price_history")


def history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows, regardless of status."""
    return read_history(spark, data_dir).selectExpr("count(*) AS history_rows")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid observations, excluding placeholder rows for failed pages."""
    return snapshot.ok_rows(read_history(spark, data_dir))


def comparable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations eligible for the sugar spread: unflavoured, with a price per litre."""
    return snapshot.comparable_rows(read_history(spark, data_dir))


def observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's ISO timestamp, UTC date and midnight epoch seconds for reporting."""
    return read_history(spark, data_dir).select(
        *OBSERVATION_KEY,
        format_iso_timestamp("scraped_at").alias("iso_time"),
        utc_day().alias("date"),
        midnight_epoch(utc_day()).alias("epoch_seconds"),
    )


def history_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per retailer for eight checks on status, fields, prices and keys."""
    retailers = read_table(spark, data_dir, "retailers")
    return quality.history_quality_audit(scan_history(spark, data_dir), retailers)


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in the current snapshot not seen at their retailer for at least a week."""
    return quality.stale_products(read_history(spark, data_dir))


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming JSON record into the record schema and add its validation result."""
    validated = payloads.conform_records(_read_incoming_records(spark, data_dir))
    return validated.drop("received_at", "payload")


def conform_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parseable incoming records of any status, projected to the record schema."""
    is_parseable = "verdict NOT IN ('bad_json', 'bad_value')"
    return conform_to_schema(
        filter_without_pushdown(conform_records(spark, data_dir), is_parseable),
        RECORD_SCHEMA,
    )


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with the accepted records, without deduplicating or writing the result."""
    return read_history(spark, data_dir).unionByName(
        conform_to_schema(_read_accepted_records(spark, data_dir), HISTORY_SCHEMA)
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted records and return the full updated history."""
    history = create_history_copy(spark, data_dir)
    history.append(_read_accepted_records(spark, data_dir))
    return history.read()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return per-run record counts and published output sizes."""
    history = create_history_copy(spark, data_dir)
    return refresh.daily_refresh(
        spark, data_dir, history.path, new_workspace_path(spark, "report")
    ).runs


def incremental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, append the accepted records, then refresh the report incrementally."""
    history = create_history_copy(spark, data_dir)
    report_path = new_workspace_path(spark, "report")
    state_path = new_workspace_path(spark, "state")
    publishing.export_report(history, report_path, state_path)
    history.append(_read_accepted_records(spark, data_dir))
    publishing.export_report(history, report_path, state_path)
    return flatten_report(read_report(spark, report_path))


def export_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prices with provenance but without retailer-authored text, and read them back."""
    path = new_workspace_path(spark, "price-facts")
    history = read_for_parsing(spark, data_dir, "price_history")
    catalog = read_tables(spark, data_dir, "retailers", "search_terms")
    price_facts.export_price_facts(history, *catalog, path)
    return price_facts.read_price_facts(spark, path)


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted records, quarantine the rest, and return per-run counts before and after."""
    history = create_history_copy(spark, data_dir)
    history_before = history.read()
    quarantine = loads.quarantine_table(spark, new_workspace_path(spark, "quarantine"))
    loads.ingest_records(_read_incoming_records(spark, data_dir), history, quarantine)
    run_totals = materialize(quality.compare_run_totals(history_before, history.read()))
    return run_totals.select(
        *RUN_KEY,
        "rows_before",
        expr("rows_after - rows_before AS rows_added"),
        "rows_after",
        "price_sum",
        scalar_aggregate(run_totals, F.sum("rows_after")).alias("history_rows"),
    )


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite replayed runs and report whether each run was kept, replaced or added.

    The overwrite must be idempotent, so it is applied twice to simulate a retry.
    """
    history = create_history_copy(spark, data_dir)
    history_before = history.read()
    replayed_records = materialize(
        loads.deduplicate_accepted_records(_read_incoming_records(spark, data_dir))
    )
    for _ in range(2):
        loads.replace_runs(replayed_records, history)
    replayed_runs = replayed_records.selectExpr(*RUN_KEY, "true AS resent").distinct()
    action = """CASE WHEN resent IS NULL THEN 'kept'
        WHEN rows_before > 0 THEN 'replaced' ELSE 'added' END"""
    return (
        quality.compare_run_totals(history_before, history.read())
        .join(replayed_runs, RUN_KEY, "left")
        .selectExpr(
            *RUN_KEY, f"{action} AS action", "rows_before", "rows_after", "price_sum"
        )
    )


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted records as one table version per day and summarise each version."""
    history = create_history_copy(spark, data_dir)
    audit_trail.load_by_day(_read_incoming_records(spark, data_dir), history)
    return audit_trail.audit_versions(history)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new history table from the archived product cards and return its rows."""
    history = _create_history_table(spark)
    cards = read_table(spark, data_dir, "product_cards")
    loads.backfill_history(cards, read_catalog(spark, data_dir), history)
    return history.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history without failures, duplicates or conflicts; count dropped rows per run."""
    return maintenance.compact_history(
        read_history(spark, data_dir), _create_history_table(spark)
    )


def reclassify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history using the current title rules and return the changed rows."""
    history = read_for_parsing(spark, data_dir, "price_history")
    return maintenance.reclassify_history(history, _create_history_table(spark))


def attach_detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history enriched with product page deposit and sugar; return checkout prices."""
    history = read_history(spark, data_dir)
    pages = read_for_parsing(spark, data_dir, "detail_pages")
    return maintenance.fill_from_detail_pages(
        history, pages, _create_history_table(spark)
    )


def merge_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted records into a snapshot table and return it with each row's merge action."""
    latest_prices = StoredShelf(spark, new_workspace_path(spark, "shelf"))
    latest_prices.rebuild(read_history(spark, data_dir))
    actions = latest_prices.update(_read_accepted_records(spark, data_dir))
    return (
        latest_prices.read()
        .join(actions, PRODUCT_KEY, "left")
        .fillna("untouched", ["action"])
    )


def update_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted records into a trend table and return it with refreshed dates flagged."""
    trend = StoredTrend(spark, new_workspace_path(spark, "trend"))
    trend.rebuild(read_history(spark, data_dir))
    refreshed_dates = trend.update(_read_accepted_records(spark, data_dir)).withColumn(
        "refreshed", lit(True)
    )
    return (
        trend.read().join(refreshed_dates, "date", "left").fillna(False, ["refreshed"])
    )


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted records into an SCD Type 2 price table and return its validity intervals."""
    price_intervals = StoredSpells(spark, new_workspace_path(spark, "spells"))
    price_intervals.rebuild(read_history(spark, data_dir))
    price_intervals.update(_read_accepted_records(spark, data_dir))
    return price_intervals.read()
