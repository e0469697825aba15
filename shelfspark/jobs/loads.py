"""Load the history from incoming records, archived cards and legacy files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, to_timestamp, xxhash64

from shelfspark.functions.times import utc_day
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.operators.admission import cap_per_page, filter_eligible_cards
from shelfspark.operators.payloads import (
    IS_ACCEPTED,
    get_accepted_records,
    conform_records,
)
from shelfspark.operators.records import build_observations
from shelfspark.operators.relational import null_safe_join, broadcast_keys_if_small
from shelfspark.sources.schemas import (
    INPUT_SCHEMAS,
    LEGACY_HISTORY_SCHEMA,
    RUN_KEY,
    STRING,
    extend_schema,
)
from shelfspark.sources.stored import WriteTransaction, VersionedTable
from shelfspark.sources.tables import Catalog, conform_to_schema
from shelfspark.sources.workspace import materialize

QUARANTINE = extend_schema(INPUT_SCHEMAS["incoming_records"], verdict=STRING)
RUNS_PER_FOLDER = 16


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of rejected records with verdict and payload, partitioned by day received."""
    return VersionedTable(spark, path, QUARANTINE, utc_day("received_at"))


def ingest_records(
    incoming: DataFrame,
    history: VersionedTable,
    quarantine: VersionedTable,
    step: WriteTransaction | None = None,
) -> None:
    """Append accepted records to the history, including duplicates, and quarantine the rest."""
    payload_if_rejected = expr(f"if({IS_ACCEPTED}, NULL, payload)")
    conformed = materialize(
        conform_records(incoming).withColumn("payload", payload_if_rejected)
    )
    quarantine.append(conformed.where(f"NOT {IS_ACCEPTED}"), step)
    history.append(conformed.where(IS_ACCEPTED), step, "ingest")


def deduplicate_accepted_records(incoming: DataFrame) -> DataFrame:
    """Return the accepted records, deduplicated by ``record_id``."""
    return get_accepted_records(incoming).dropDuplicates(["record_id"])


def replace_runs(
    records: DataFrame, history: VersionedTable, runs: DataFrame | None = None
) -> None:
    """Replace all rows of ``runs`` with ``records``, defaulting to the runs found in ``records``.

    Only date partitions with existing rows for those runs are rewritten. The write is idempotent.
    """
    records = materialize(conform_to_schema(records, history.schema))
    runs = broadcast_keys_if_small((records if runs is None else runs).select(*RUN_KEY))
    existing = history.read().where(
        col("run_id").between(*runs.agg(F.min("run_id"), F.max("run_id")).first())
    )
    days = history.partitions_of(existing.join(runs, RUN_KEY, "semi"))
    unaffected_rows = history.read(days).join(runs, RUN_KEY, "anti")
    history.replace(unaffected_rows.unionByName(records), days, note="replace runs")


def replace_runs_incrementally(
    records: DataFrame,
    runs: DataFrame,
    days: Collection[str],
    history: VersionedTable,
    step: WriteTransaction,
) -> None:
    """Replace all rows of ``runs`` with ``records``, which must be distinct.

    ``days`` must cover every existing row of those runs. New rows are appended, and only folders
    with deleted rows are rewritten. Each folder is written with a few runs, so the rewrite cost
    does not depend on how many other runs share those partitions.
    """
    columns = history.schema.names
    records = materialize(conform_to_schema(records, history.schema))
    existing = materialize(history.read_located(days).join(runs, RUN_KEY, "semi"))
    deletes = null_safe_join(existing, records, columns, "anti")
    folders = [folder for (folder,) in deletes.select("folder").distinct().collect()]
    inserts = null_safe_join(
        records, existing.where(~col("folder").isin(folders)), columns, "anti"
    )
    rows = materialize(
        history.read_folders(folders).join(runs, RUN_KEY, "anti").unionByName(inserts)
    )
    num_buckets = (
        rows.select(*RUN_KEY).distinct().count()
        // (RUNS_PER_FOLDER * max(len(days), 1))
        + 1
    )
    history.swap(
        folders, rows, step, "revise runs", pmod(xxhash64(*RUN_KEY), lit(num_buckets))
    )


def backfill_history(
    cards: DataFrame,
    catalog: Catalog,
    history: VersionedTable,
    rules: TitleRules = DEFAULT_RULES,
) -> None:
    """Filter and cap archived cards from all runs in one batch, and append them as records."""
    eligible = materialize(filter_eligible_cards(cards, catalog.allowed_brands))
    capped = cap_per_page(eligible, catalog.retailers)
    history.append(
        build_observations(capped, catalog.retailers, rules=rules), note="backfill"
    )


def import_legacy_history(legacy_path: str, history: VersionedTable) -> None:
    """Append a legacy Parquet history that has ISO timestamp strings and no run IDs.

    Rows are grouped into one run per retailer and UTC date, with that date as the ``run_id``.
    """
    legacy = history.spark.read.schema(LEGACY_HISTORY_SCHEMA).parquet(legacy_path)
    parsed = legacy.withColumn("scraped_at", to_timestamp("scraped_at"))
    history.append(
        parsed.withColumn("run_id", utc_day().cast("string")), note="legacy import"
    )
