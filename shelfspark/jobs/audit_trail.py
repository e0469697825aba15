"""Store the history as an audit trail, with one permanently readable version per daily load."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, row_number, struct, when

from shelfspark.functions.times import utc_day
from shelfspark.operators.key_filter import prefilter_by_keys
from shelfspark.operators.payloads import get_accepted_records
from shelfspark.operators.snapshot import newest_rows, ok_rows
from shelfspark.sources.schemas import HISTORY_SCHEMA, PRODUCT_KEY
from shelfspark.sources.stored import VersionedTable, with_folder
from shelfspark.sources.workspace import materialize

RECEIVED_NOTE_PREFIX = "received on "
# Sort columns that determine which of a product's rows holds its current shelf price.
PRICE_ORDERING_COLUMNS = [
    name
    for name in HISTORY_SCHEMA.names[: HISTORY_SCHEMA.names.index("base_price") + 1]
    if name not in PRODUCT_KEY
]


def split_daily_loads(incoming: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split accepted records by UTC day received into (commit note, records) pairs, oldest first."""
    records = materialize(
        get_accepted_records(incoming).withColumn("day", utc_day("received_at"))
    )
    days = sorted(day for (day,) in records.select("day").distinct().collect())
    return [
        (f"{RECEIVED_NOTE_PREFIX}{day}", records.where(col("day") == day))
        for day in days
    ]


def load_by_day(incoming: DataFrame, history: VersionedTable) -> None:
    """Append each load from `split_daily_loads` as a separate version."""
    for note, records in split_daily_loads(incoming):
        history.append(records, note=note)


def _read_versioned_rows(history: VersionedTable) -> tuple[DataFrame, DataFrame]:
    """Return the version metadata and the rows tagged with the ``version`` that added them.

    Both include an ``era``, which identifies a sequence of append-only versions. A version that
    overwrites data starts a new era and is treated as having added all of its rows.
    """
    versions, additions, era, previous_folders = [], [], 0, set()
    for version in map(history.log.version, history.log.numbers()):
        folders = set(version.folders)
        if not previous_folders <= folders:
            era, previous_folders = era + 1, set()
        version_key = {"era": era, "version": version.number}
        versions.append(
            version_key
            | {"received": (version.note or "").removeprefix(RECEIVED_NOTE_PREFIX)}
        )
        additions += [
            version_key | {"folder": folder} for folder in folders - previous_folders
        ]
        previous_folders = folders

    def to_dataframe(rows: list[dict], string_column: str) -> DataFrame:
        schema = pa.schema(
            {"era": pa.int32(), "version": pa.int32(), string_column: pa.string()}
        )
        return history.spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    rows = with_folder(
        history.read_folders({addition["folder"] for addition in additions})
    )
    folder_versions = broadcast(to_dataframe(additions, "folder"))
    return to_dataframe(versions, "received"), rows.join(folder_versions, "folder")


def audit_versions(history: VersionedTable) -> DataFrame:
    """Count the rows, products and repriced products in each version.

    Rows are reduced to one per product and version, then counted with running sums, so the query
    plan is the same for any number of versions.
    """
    if not history.exists():
        raise FileNotFoundError(f"there is no stored history at {history.path}")
    versions, rows = _read_versioned_rows(history)
    keys = [*PRODUCT_KEY, "era", "version"]
    latest_timestamps = (
        ok_rows(rows).groupBy(*keys).agg(F.max("scraped_at").alias("scraped_at"))
    )
    # Repartition by product so the per-version deduplication and running maximum share a shuffle.
    candidates = prefilter_by_keys(ok_rows(rows), latest_timestamps).repartition(
        *PRODUCT_KEY
    )
    era_window = Window.partitionBy("era").orderBy("version")
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("version")
    price_changed = "previous.base_price IS DISTINCT FROM current.base_price"
    changes = (
        newest_rows(candidates, keys, PRICE_ORDERING_COLUMNS)
        .withColumn(
            "current",
            F.max(struct("era", *PRICE_ORDERING_COLUMNS)).over(product_window),
        )
        .withColumn("previous", lag("current").over(product_window))
        .groupBy("version")
        .agg(
            expr("count_if(previous.era IS DISTINCT FROM era) AS entered"),
            expr(f"count_if(previous.era = era AND {price_changed}) AS moved_within"),
            expr(
                f"count_if(previous.era = era - 1 AND {price_changed}) AS moved_across"
            ),
        )
    )
    is_era_start = row_number().over(era_window) == 1
    return (
        versions.join(rows.groupBy("version").count(), "version", "left")
        .join(changes, "version", "left")
        .fillna(0)
        .select(
            "version",
            col("received").try_cast("date").alias("received_date"),
            F.sum("count").over(era_window).alias("history_rows"),
            F.sum("entered").over(era_window).alias("products"),
            when(is_era_start, col("moved_across"))
            .otherwise(col("moved_within"))
            .alias("repriced_products"),
        )
    )
