"""Quarantine pages that fail to parse, and reprocess them once the parser is fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substr

from shelfspark.functions.markup import CardParser
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.jobs.loads import replace_runs
from shelfspark.operators.cards import IS_SUCCESSFUL_FETCH
from shelfspark.operators.records import FAILURE_VALUES, PARSE_ERROR, run_records
from shelfspark.operators.relational import broadcast_keys_if_small
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import INPUT_SCHEMAS, RUN_KEY, STRING, extend_schema
from shelfspark.sources.stored import VersionedTable
from shelfspark.sources.tables import Catalog
from shelfspark.sources.workspace import materialize

FAILED_PAGES = extend_schema(INPUT_SCHEMAS["listing_pages"], error_class=STRING)


class PageRecovery:
    """Load landed pages into a history table, quarantining those that raise parser errors.

    Both `load` and `recover` return one row per processed page, with its ``status`` and
    ``stored_rows``, the number of its records now in the history.
    """

    def __init__(
        self,
        catalog: Catalog,
        history: VersionedTable,
        quarantine_path: str,
        rules: TitleRules = DEFAULT_RULES,
    ):
        self.catalog = catalog
        self.history = history
        self.rules = rules
        self.quarantine = VersionedTable(history.spark, quarantine_path, FAILED_PAGES)

    def load(self, pages: DataFrame, parser: CardParser | None = None) -> DataFrame:
        """Append the OK records and quarantine each failed page in full, with its error class."""
        records = materialize(run_records(pages, self.catalog, self.rules, parser))
        self.quarantine.append(_get_failed_pages(pages, records))
        self.history.append(ok_rows(records), note="landed pages")
        return self._outcome(pages, records)

    def recover(self, pages: DataFrame, parser: CardParser | None = None) -> DataFrame:
        """Reprocess runs with quarantined pages, and remove pages that now parse from quarantine.

        A recovered page can take precedence over later pages with the same SKUs, so ``pages`` must
        include the other pages of those runs. The quarantine is written last, so an interrupted
        recovery is safe to retry.
        """
        failed_pages = self.quarantine.read()
        other_pages = pages.join(
            broadcast_keys_if_small(failed_pages.select(*RUN_KEY)), RUN_KEY, "semi"
        )
        other_pages = other_pages.join(
            broadcast_keys_if_small(failed_pages.select("page_id")), "page_id", "anti"
        )
        pages = other_pages.unionByName(failed_pages.drop("error_class"))
        records = materialize(run_records(pages, self.catalog, self.rules, parser))
        if not failed_pages.isEmpty():
            replace_runs(ok_rows(records), self.history, runs=failed_pages)
            self.quarantine.replace(_get_failed_pages(pages, records))
        return self._outcome(pages, records)

    def _outcome(self, pages: DataFrame, records: DataFrame) -> DataFrame:
        stored_records = ok_rows(records).join(
            self.history.read(), [*RUN_KEY, "product_id"], "semi"
        )
        errors = (
            self.quarantine.read()
            .select("page_id", "error_class")
            .dropDuplicates(["page_id"])
        )
        return (
            pages.join(errors, "page_id", "left")
            .withColumn("fetch_error", coalesce("fetch_error", "error_class"))
            .join(stored_records.groupBy("page_id").count(), "page_id", "left")
            .selectExpr(
                "page_id",
                *RUN_KEY,
                f"if({IS_SUCCESSFUL_FETCH}, 'OK', {FAILURE_VALUES['status']}) AS status",
                "coalesce(count, 0) AS stored_rows",
            )
        )


def _get_failed_pages(pages: DataFrame, records: DataFrame) -> DataFrame:
    error_class = substr("status", lit(len(PARSE_ERROR) + 1)).alias("error_class")
    errors = records.where(col("status").startswith(PARSE_ERROR)).select(
        "page_id", error_class
    )
    return pages.where(IS_SUCCESSFUL_FETCH).join(
        broadcast_keys_if_small(errors), "page_id"
    )
