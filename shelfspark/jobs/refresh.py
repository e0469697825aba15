"""The daily refresh job, its dry run, and a resumable loader for a backlog of landed pages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.jobs.publishing import export_report, history_sizes, report_is_current
from shelfspark.operators.records import run_health, run_listing, run_records
from shelfspark.operators.relational import scalar_aggregate, with_row_number
from shelfspark.operators.snapshot import IS_OK, ok_rows
from shelfspark.sources.report import read_report
from shelfspark.sources.schemas import BOOLEAN, LONG, RUN_KEY, STRING, build_schema
from shelfspark.sources.stored import WriteTransaction, VersionedTable, history_table
from shelfspark.sources.tables import read_catalog, read_for_parsing, read_table
from shelfspark.sources.workspace import materialize

LEDGER = build_schema(retailer=STRING, run_id=STRING, instalment=LONG, finished=BOOLEAN)


class RefreshResult(NamedTuple):
    """Result of a refresh: whether any run was published, and one summary row per run."""

    succeeded: bool
    runs: DataFrame


class DryRunResult(NamedTuple):
    """Preview of the records a refresh would write."""

    ok_rows: int
    total_rows: int
    listing: DataFrame

    @property
    def succeeded(self) -> bool:
        return self.ok_rows > 0


def dry_run_refresh(
    spark: SparkSession, input_dir: str, rules: TitleRules = DEFAULT_RULES
) -> DryRunResult:
    """Process the landed pages without writing to the history or the report."""
    pages = read_for_parsing(spark, input_dir, "listing_pages")
    records = materialize(run_records(pages, read_catalog(spark, input_dir), rules))
    ok_count, total_count = records.selectExpr(f"count_if({IS_OK})", "count(*)").first()
    return DryRunResult(ok_count, total_count, run_listing(records))


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    history_path: str,
    report_path: str,
    state_path: str = "",
    rules: TitleRules = DEFAULT_RULES,
) -> RefreshResult:
    """Parse landed pages, append the OK records to the history and publish the report.

    A run with some failed pages is still published. If no run has an OK record, nothing is
    written, so a blocked scrape never overwrites a good report. After its first execution, the job
    reads only the new load; see `export_report` for ``state_path``.
    """
    pages = read_for_parsing(spark, input_dir, "listing_pages")
    records = materialize(run_records(pages, read_catalog(spark, input_dir), rules))
    history = history_table(spark, history_path)
    succeeded = not ok_rows(records).isEmpty()
    if succeeded:
        history.append(ok_rows(records), note="daily refresh")
        history_counts = export_report(history, report_path, state_path).sizes.read()
        report_counts = [
            scalar_aggregate(df, count("*")) for df in read_report(spark, report_path)
        ]
    else:
        history_counts = history_sizes(history.read())
        report_counts = [lit(None).cast("long")] * 3
    runs = (
        run_health(pages, records)
        .join(history_counts, "retailer", "left")
        .fillna(0, ["history_rows"])
        .withColumns(
            dict(zip(("latest_rows", "spread_rows", "trend_rows"), report_counts))
        )
    )
    return RefreshResult(succeeded, runs)


class BacklogLoader:
    """Load a backlog of complete runs in batches (instalments), exactly once across restarts.

    A ledger first assigns every new run to a numbered batch. Each batch is appended to the history
    and then marked as finished. The append is idempotent, so a failure between the two writes
    creates no duplicates. Late-arriving pages for a finished run are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        history_path: str,
        report_path: str,
        ledger_path: str,
        state_path: str = "",
        rules: TitleRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.state_path, self.rules = state_path, rules
        self.input_dir = input_dir
        self.report_path = report_path
        self.history = history_table(spark, history_path)
        self.ledger = VersionedTable(spark, ledger_path, LEDGER)

    def run(self, instalments: int = 2) -> None:
        """Load pending batches and republish a stale report. Writes nothing if up to date."""
        for batch_id in self.plan(instalments):
            self.write(batch_id)
            self.record(batch_id)
        if self.history.exists() and not report_is_current(
            self.history, self.report_path
        ):
            export_report(self.history, self.report_path, self.state_path)

    def plan(self, instalments: int) -> list[int]:
        """Split new runs evenly into ``instalments`` batches and return all pending batch IDs."""
        batch_status = self._instalments()
        landed_runs = (
            read_table(self.spark, self.input_dir, "listing_pages")
            .select(*RUN_KEY)
            .distinct()
        )
        new_runs = landed_runs.join(self.ledger.read(), RUN_KEY, "anti")
        if not new_runs.isEmpty():
            # A reset ledger must not reuse batch IDs that the history would skip as committed.
            used_ids = {*batch_status, self.history.last_step(self.ledger.path)} - {
                None
            }
            next_id = max(used_ids, default=-1) + 1
            self.ledger.append(
                with_row_number(new_runs, [], ["run_id", "retailer"]).selectExpr(
                    *RUN_KEY,
                    f"{next_id} + (position - 1) * {instalments} div group_rows AS instalment",
                    "false AS finished",
                )
            )
            batch_status = self._instalments()
        return sorted(
            batch_id for batch_id, finished in batch_status.items() if not finished
        )

    def write(self, batch_id: int) -> None:
        """Append a batch's OK records to the history, unless the batch is already committed."""
        step = WriteTransaction(self.ledger.path, batch_id)
        if self.history.has_taken(step):
            return
        runs = self._runs_of(batch_id)
        # Batches are assigned in run_id order, so a range filter skips other batches' markup.
        run_id_range = runs.agg(F.min("run_id"), F.max("run_id")).first()
        pages = read_for_parsing(self.spark, self.input_dir, "listing_pages")
        pages = pages.where(col("run_id").between(*run_id_range)).join(
            runs, RUN_KEY, "semi"
        )
        records = run_records(
            pages, read_catalog(self.spark, self.input_dir), self.rules
        )
        self.history.append(ok_rows(records), step, f"catch-up instalment {batch_id}")

    def record(self, batch_id: int) -> None:
        """Mark a batch's runs as finished in the ledger."""
        self.ledger.append(self._runs_of(batch_id).withColumn("finished", lit(True)))

    def _runs_of(self, batch_id: int) -> DataFrame:
        return self.ledger.read().where(f"instalment = {batch_id} AND NOT finished")

    def _instalments(self) -> dict[int, bool]:
        return dict(
            self.ledger.read().groupBy("instalment").agg(bool_or("finished")).collect()
        )
