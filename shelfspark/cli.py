"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries.

Each command is a function whose parameters after the Spark session become its CLI options.
Returning False makes the process exit with status 1.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.jobs import audit_trail, loads, maintenance
from shelfspark.jobs.derived import StoredShelf, StoredSpells, StoredTrend
from shelfspark.jobs.price_facts import export_price_facts
from shelfspark.jobs.publishing import export_report
from shelfspark.jobs.recovery import PageRecovery
from shelfspark.jobs.refresh import BacklogLoader, daily_refresh, dry_run_refresh
from shelfspark.models.sugar_class import predict_sugar_class, train_sugar_class
from shelfspark.models.title_match import predict_title_match, train_title_match
from shelfspark.models.token_classifier import TokenClassifier
from shelfspark.operators.dashboard import dashboard_kpis
from shelfspark.operators.payloads import get_accepted_records
from shelfspark.plans.registry import discover_queries
from shelfspark.session import build_session
from shelfspark.sources.report import (
    ReportTooLargeError,
    read_report,
    export_json_document,
)
from shelfspark.sources.schemas import RUN_KEY, SchemaMismatchError
from shelfspark.sources.stored import history_table
from shelfspark.sources.tables import (
    read_catalog,
    read_validated_table,
    read_for_parsing,
    read_with_small_splits,
    read_tables,
)
from shelfspark.sources.workspace import new_workspace_path
from shelfspark.streaming.alerts import DetailPriceCheck, PriceAlerts
from shelfspark.streaming.feeds import StreamConfig
from shelfspark.streaming.ingest import PageIngest, RecordIngest
from shelfspark.streaming.views import (
    DailyTrend,
    FetchHealth,
    LatestPrices,
    SugarSpread,
)

PREVIEW_ROWS = 100
OPTION_HELP = {
    "output": "a new path for the whole result",
    "rules": "a JSON file with title rules that replace the default ones",
}
DERIVED_TABLES = {"shelf": StoredShelf, "trend": StoredTrend, "spells": StoredSpells}
STREAMED_VIEWS = {
    "latest-prices": LatestPrices,
    "daily-trend": DailyTrend,
    "sugar-spread": SugarSpread,
    "price-alerts": PriceAlerts,
    "fetch-health": FetchHealth,
    "detail-price-check": DetailPriceCheck,
}
MODELS = {
    "sugar-class": ("title_labels", train_sugar_class, predict_sugar_class),
    "title-match": ("match_labels", train_title_match, predict_title_match),
}
COMMANDS: dict[str, tuple[Callable, dict]] = {}


def _register_command(name: str, /, **choices: Sequence[str]) -> Callable:
    def register(function: Callable) -> Callable:
        COMMANDS[name] = function, choices
        return function

    return register


def _write_and_preview(df: DataFrame, output: str = "") -> None:
    """Write to a new Parquet directory (in the workspace by default) and show a preview."""
    output = output or new_workspace_path(df.sparkSession, "result")
    df.write.parquet(output)
    written_df = df.sparkSession.read.parquet(output)
    written_df.orderBy("_metadata.file_name", "_metadata.row_index").show(
        PREVIEW_ROWS, truncate=False
    )
    print(f"All {written_df.count()} rows are in {output}")


def _load_title_rules(path: str) -> TitleRules:
    return (
        TitleRules.from_json(Path(path).read_text(encoding="utf-8"))
        if path
        else DEFAULT_RULES
    )


def _print_row_count(spark: SparkSession, history: str) -> None:
    print(f"The history holds {history_table(spark, history).read().count()} rows.")


@_register_command("refresh")
def _refresh(
    spark: SparkSession,
    data: str,
    history: str,
    report: str,
    state: str = "",
    rules: str = "",
    output: str = "",
) -> bool:
    """Load the daily pages into the history and report. Fails if no run has an OK record."""
    result = daily_refresh(
        spark, data, history, report, state, _load_title_rules(rules)
    )
    _write_and_preview(result.runs.orderBy("published", *RUN_KEY), output)
    if not result.succeeded:
        print("No run has an OK record, so nothing was written.", file=sys.stderr)
    return result.succeeded


@_register_command("trial-run")
def _dry_run(spark: SparkSession, data: str, rules: str = "", output: str = "") -> bool:
    """Dry-run the daily job and list the records it would write. Fails if no record is OK."""
    result = dry_run_refresh(spark, data, _load_title_rules(rules))
    print(f"{result.ok_rows} of {result.total_rows} records are OK.")
    _write_and_preview(result.listing.orderBy(*RUN_KEY, "position"), output)
    return result.succeeded


@_register_command("catch-up")
def _catch_up(
    spark: SparkSession,
    data: str,
    history: str,
    report: str,
    ledger: str,
    instalments: int = 2,
    state: str = "",
    rules: str = "",
) -> None:
    """Load a backlog of landed pages. Rerun the same command to resume after an interruption."""
    BacklogLoader(
        spark, data, history, report, ledger, state, _load_title_rules(rules)
    ).run(instalments)
    _print_row_count(spark, history)


@_register_command("pages", action=["load", "recover"])
def _load_or_recover_pages(
    spark: SparkSession,
    action: str,
    data: str,
    history: str,
    quarantine: str,
    rules: str = "",
    output: str = "",
) -> None:
    """Load pages and quarantine parse failures, or reprocess the quarantined pages."""
    table = history_table(spark, history)
    job = PageRecovery(
        read_catalog(spark, data), table, quarantine, _load_title_rules(rules)
    )
    step = job.load if action == "load" else job.recover
    _write_and_preview(step(read_for_parsing(spark, data, "listing_pages")), output)


@_register_command("ingest")
def _ingest(spark: SparkSession, data: str, history: str, quarantine: str) -> None:
    """Append valid incoming JSON records and quarantine the invalid ones."""
    incoming_df = read_for_parsing(spark, data, "incoming_records")
    rejects_table = loads.quarantine_table(spark, quarantine)
    loads.ingest_records(incoming_df, history_table(spark, history), rejects_table)
    _print_row_count(spark, history)


@_register_command("replay")
def _replay(spark: SparkSession, data: str, history: str) -> None:
    """Overwrite entire runs with their versions from the incoming records."""
    replay_df = loads.deduplicate_accepted_records(
        read_for_parsing(spark, data, "incoming_records")
    )
    loads.replace_runs(replay_df, history_table(spark, history))
    _print_row_count(spark, history)


@_register_command("load-by-day")
def _load_by_day(spark: SparkSession, data: str, history: str) -> None:
    """Append incoming records, creating one history version per arrival date."""
    incoming_df = read_for_parsing(spark, data, "incoming_records")
    audit_trail.load_by_day(incoming_df, history_table(spark, history))
    _print_row_count(spark, history)


@_register_command("versions")
def _list_versions(spark: SparkSession, history: str, output: str = "") -> None:
    """List the history's versions with their sizes and price changes."""
    _write_and_preview(
        audit_trail.audit_versions(history_table(spark, history)).orderBy("version"),
        output,
    )


@_register_command("backfill")
def _backfill(spark: SparkSession, data: str, history: str, rules: str = "") -> None:
    """Backfill the history from archived product cards."""
    cards_df = read_for_parsing(spark, data, "product_cards")
    catalog = read_catalog(spark, data)
    loads.backfill_history(
        cards_df, catalog, history_table(spark, history), _load_title_rules(rules)
    )
    _print_row_count(spark, history)


@_register_command("import")
def _import(spark: SparkSession, data: str, history: str) -> None:
    """Append the plain Parquet table price_history to the stored history."""
    read_validated_table(spark, data, "price_history")
    source_df = read_with_small_splits(spark, data, "price_history")
    history_table(spark, history).load(source_df, note="import")
    _print_row_count(spark, history)


@_register_command("import-legacy")
def _import_legacy(spark: SparkSession, legacy: str, history: str) -> None:
    """Append a legacy Parquet history with string timestamps and no run ids."""
    loads.import_legacy_history(legacy, history_table(spark, history))
    _print_row_count(spark, history)


@_register_command("compact")
def _compact(spark: SparkSession, history: str, output: str = "") -> None:
    """Rewrite the history, removing failure rows, duplicates and conflicts."""
    table = history_table(spark, history)
    run_stats_df = maintenance.compact_history(table.read(), table)
    _write_and_preview(run_stats_df.where("rows_after < rows_before"), output)


@_register_command("merge-folders")
def _merge_folders(spark: SparkSession, history: str) -> None:
    """Merge the directories created by each day's small loads, without changing any rows."""
    maintenance.merge_folders(history_table(spark, history))


@_register_command("reclassify")
def _reclassify(
    spark: SparkSession, history: str, rules: str = "", output: str = ""
) -> None:
    """Apply the current title rules to the entire history."""
    table = history_table(spark, history)
    changes_df = maintenance.reclassify_history(
        table.read(), table, _load_title_rules(rules)
    )
    _write_and_preview(changes_df.groupBy("changed_columns").count(), output)


@_register_command("fill-details")
def _fill_details(spark: SparkSession, data: str, history: str) -> None:
    """Enrich the history with deposits and sugar content from product pages."""
    table = history_table(spark, history)
    pages_df = read_for_parsing(spark, data, "detail_pages")
    maintenance.fill_from_detail_pages(table.read(), pages_df, table)


@_register_command("export")
def _export(spark: SparkSession, history: str, report: str, state: str = "") -> None:
    """Publish the dashboard's JSON report to its fixed path, reading only new loads."""
    export_report(history_table(spark, history), report, state)


@_register_command("export-facts")
def _export_facts(spark: SparkSession, data: str, history: str, output: str) -> None:
    """Export prices and their provenance for external use, excluding retailer text."""
    catalog = read_tables(spark, data, "retailers", "search_terms")
    export_price_facts(history_table(spark, history).read(), *catalog, output)


@_register_command("bundle")
def _bundle(spark: SparkSession, report: str, output: str) -> None:
    """Export a small published report to a single new JSON file for a static web page."""
    export_json_document(spark, report, output)


@_register_command("kpis")
def _show_kpis(spark: SparkSession, report: str) -> None:
    """Show the published report's KPIs."""
    dashboard_kpis(read_report(spark, report)).show(truncate=False)


@_register_command("derive", table=DERIVED_TABLES)
def _derive(spark: SparkSession, table: str, history: str, output: str) -> None:
    """Rebuild a derived table (shelf, trend or price spells) from the history."""
    DERIVED_TABLES[table](spark, output).rebuild(history_table(spark, history).read())


@_register_command("update", table=DERIVED_TABLES)
def _update(spark: SparkSession, table: str, data: str, output: str) -> None:
    """Merge incoming records into a derived table (shelf, trend or price spells)."""
    accepted_df = get_accepted_records(
        read_for_parsing(spark, data, "incoming_records")
    )
    DERIVED_TABLES[table](spark, output).update(accepted_df)


@_register_command("stream-pages")
def _stream_pages(
    spark: SparkSession,
    data: str,
    history: str,
    state: str,
    interval: str = "",
    files: int = 0,
    rules: str = "",
) -> None:
    """Stream search pages into the history as they land."""
    config = StreamConfig(spark, data, f"{state}/checkpoint", files, interval)
    PageIngest(spark, data, history, state, _load_title_rules(rules)).start(
        config
    ).awaitTermination()


@_register_command("stream-records")
def _stream_records(
    spark: SparkSession,
    data: str,
    history: str,
    state: str,
    interval: str = "",
    files: int = 0,
) -> None:
    """Stream incoming JSON records into the history with exactly-once semantics."""
    config = StreamConfig(spark, data, f"{state}/checkpoint", files, interval)
    RecordIngest(spark, history, state).start(config).awaitTermination()


@_register_command("stream", view=STREAMED_VIEWS)
def _stream(
    spark: SparkSession,
    view: str,
    data: str,
    state: str,
    interval: str = "",
    files: int = 0,
) -> None:
    """Incrementally update a materialised view as its input arrives."""
    job = STREAMED_VIEWS[view](spark, f"{state}/{view}")
    config = StreamConfig(spark, data, f"{state}/{view}-checkpoint", files, interval)
    job.start(config).awaitTermination()
    _write_and_preview(job.read())


@_register_command("train", kind=MODELS)
def _train(spark: SparkSession, kind: str, data: str, model: str) -> bool:
    """Train a model on all manually verified labels and save it to a new directory."""
    table, train, _ = MODELS[kind]
    classifier = train(read_for_parsing(spark, data, table))
    if classifier:
        classifier.save(model)
    else:
        print(f"{table} has no checked rows to learn from.", file=sys.stderr)
    return classifier is not None


@_register_command("predict", kind=MODELS)
def _predict(
    spark: SparkSession, kind: str, model: str, titles: str, output: str
) -> None:
    """Apply a saved model to Parquet data with a title column, or title_a and title_b columns."""
    _, _, predict = MODELS[kind]
    predict(TokenClassifier.load(model), spark.read.parquet(titles)).write.parquet(
        output
    )


@_register_command("query", name=discover_queries())
def _query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Write a predefined query's result to a new Parquet directory and show a preview."""
    _write_and_preview(discover_queries()[name](spark, data), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfspark", description="Shelf-price analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (function, choices) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(function=function)
        for option in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{option.name}"
            help_text = OPTION_HELP.get(option.name)
            if option.name in choices:
                command.add_argument(option.name, choices=sorted(choices[option.name]))
            elif option.default is option.empty:
                command.add_argument(flag, required=True, help=help_text)
            else:
                option_type = option.annotation
                default = option.default
                command.add_argument(
                    flag, type=option_type, default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    master = options.pop("master")
    try:
        return 1 if function(spark or build_session(master), **options) is False else 0
    except (
        FileNotFoundError,
        FileExistsError,
        ReportTooLargeError,
        SchemaMismatchError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
