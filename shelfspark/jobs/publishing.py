"""Publish a history table's report incrementally, using the rows added since the last update."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, greatest

from shelfspark.jobs.derived import TREND_TOTALS
from shelfspark.operators.dashboard import format_report
from shelfspark.operators.snapshot import (
    HISTORY_VALUE_COLUMNS,
    IS_COMPARABLE,
    IS_OK,
    get_current_snapshot,
    newest_of_many,
    ok_rows,
)
from shelfspark.operators.spread import get_latest_comparable, compute_spread
from shelfspark.operators.trend import compute_trend_means, trend_totals
from shelfspark.sources.incremental import RunningTotals, append_and_fold
from shelfspark.sources.report import Report, read_report_note, write_report
from shelfspark.sources.schemas import (
    HISTORY_SCHEMA,
    LONG,
    PRODUCT_KEY,
    STRING,
    TREND_KEY,
    build_schema,
)
from shelfspark.sources.stored import WriteTransaction, VersionedTable
from shelfspark.sources.workspace import materialize, run_concurrently

HISTORY_SIZES = build_schema(retailer=STRING, history_rows=LONG)
# Allowed growth of the latest-rows table before compaction. Bounds a report's extra sorting.
MAX_UNMERGED_FRACTION = 0.1


class ReportState:
    """Incremental report state: the latest rows per product, trend totals and row counts."""

    def __init__(self, history: VersionedTable, path: str):
        self.history = history
        self.newest = VersionedTable(
            history.spark, f"{path}/newest", HISTORY_SCHEMA, clustered=True
        )
        self.trend = RunningTotals(
            history.spark, f"{path}/trend", TREND_TOTALS, TREND_KEY
        )
        self.sizes = RunningTotals(
            history.spark, f"{path}/sizes", HISTORY_SIZES, ["retailer"]
        )

    def catch_up(self) -> None:
        """Apply new loads. After the initial build, only a rewritten history needs a full scan."""
        step = WriteTransaction(self.history.path, self.history.log.latest().number)
        append_latest = partial(
            append_and_fold, self.newest, fold=_select_latest_candidates
        )
        updates = []
        for table, update_fn, aggregate_fn in (
            (self.newest, append_latest, _select_latest_candidates),
            (self.trend.table, self.trend.add, trend_totals),
            (self.sizes.table, self.sizes.add, history_sizes),
        ):
            last_applied = table.last_step(step.writer)
            if last_applied == step.number:
                continue
            new_rows = (
                None
                if last_applied is None
                else self.history.rows_added(last_applied, step.number)
            )
            if new_rows is None:
                return self._rebuild(step)
            updates.append(partial(update_fn, aggregate_fn(new_rows), step=step))
        if updates:
            run_concurrently(self.history.spark, *updates)

    def fold(self) -> None:
        """Compact the latest-rows table once appends exceed ``MAX_UNMERGED_FRACTION``.

        Otherwise every later report would filter out the same superseded rows again, for both the
        snapshot and the price spread.
        """
        get_folder_size = self.newest.log.folder.bytes_in
        write_sizes = [
            sum(map(get_folder_size, folders)) for folders in self.newest.writes()
        ]
        if (
            write_sizes
            and sum(write_sizes[1:]) > MAX_UNMERGED_FRACTION * write_sizes[0]
        ):
            self.newest.replace(_select_latest_candidates(self.newest.read()))

    def report(self) -> Report:
        """Build the report as of the last `catch_up`. Calling `fold` first makes this cheaper."""
        latest = self.newest.read()
        snapshot = get_current_snapshot(latest, reduced=True)
        spread = compute_spread(get_latest_comparable(latest, reduced=True))
        return format_report(snapshot, spread, compute_trend_means(self.trend.read()))

    def _rebuild(self, step: WriteTransaction) -> None:
        """Rebuild from the full history any state table that has not committed ``step``.

        One aggregation by product yields both the row counts and the latest timestamps.
        """
        rows = self.history.read(version=step.number)
        products = materialize(_product_totals(rows))
        run_concurrently(
            self.history.spark,
            partial(
                self.newest.replace,
                _select_latest_candidates(rows, products),
                step=step,
            ),
            partial(self.trend.table.replace, trend_totals(rows), step=step),
            partial(
                self.sizes.table.replace,
                history_sizes(products, "stored_rows"),
                step=step,
            ),
        )


def export_report(
    history: VersionedTable, report_path: str, state_path: str = ""
) -> ReportState:
    """Publish the history's report to ``report_path``, replacing the previous one.

    Incremental state, which avoids rescanning old loads, is stored at ``state_path``. It defaults
    to a subfolder of the history table.
    """
    if not history.exists():
        raise FileNotFoundError(f"there is no stored history at {history.path}")
    state = ReportState(history, state_path or f"{history.path}/_report-state")
    note = _describe_version(history)
    state.catch_up()
    state.fold()
    write_report(state.report(), report_path, note)
    return state


def report_is_current(history: VersionedTable, report_path: str) -> bool:
    """Return whether the published report reflects the history's current version."""
    return read_report_note(history.spark, report_path) == _describe_version(history)


def history_sizes(history: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows of any status per retailer, or sum the ``weight`` column if one is given."""
    row_count = count("*") if weight is None else F.sum(weight)
    return history.groupBy("retailer").agg(row_count.alias("history_rows"))


def _describe_version(history: VersionedTable) -> str:
    return f"{history.path} at version {history.log.latest().number}"


def _product_totals(history: DataFrame) -> DataFrame:
    """Return each product's row count and latest comparable and non-comparable timestamps.

    The count includes rows of any status, while the timestamps consider only OK rows.
    """
    observed_at = f"if({IS_OK}, scraped_at, NULL)"
    return history.groupBy(*PRODUCT_KEY).agg(
        expr("count(*) AS stored_rows"),
        expr(f"max(if({IS_COMPARABLE}, {observed_at}, NULL)) AS last_comparable"),
        expr(f"max(if({IS_COMPARABLE}, NULL, {observed_at})) AS last_other"),
    )


def _select_latest_candidates(
    history: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return at most two rows per product, including its latest and its latest comparable row.

    Pass the history's `_product_totals` as ``products`` to avoid recomputing them.
    """
    if products is None:
        products = _product_totals(history)
    timestamps = array("last_comparable", greatest("last_comparable", "last_other"))
    latest_timestamps = products.select(
        *PRODUCT_KEY, explode(timestamps).alias("scraped_at")
    )
    rows = ok_rows(history).withColumn("comparable", expr(f"({IS_COMPARABLE}) IS TRUE"))
    return newest_of_many(
        rows, [*PRODUCT_KEY, "comparable"], HISTORY_VALUE_COLUMNS, latest_timestamps
    )
