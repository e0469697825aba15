"""Maintenance jobs that clean, correct and rewrite the history.

Each job reads ``history`` and commits the result as a new version of ``target``. The target may be
the source table itself, and its earlier versions remain readable.
"""

from pyspark.sql import DataFrame

from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.operators.details import (
    attach_detail_facts,
    compute_checkout_prices,
    extract_detail_facts,
)
from shelfspark.operators.quality import (
    DERIVED_FIELDS,
    deduplicate_history,
    compaction_audit,
    recompute_derived_fields,
)
from shelfspark.operators.relational import filter_without_pushdown
from shelfspark.sources.schemas import OBSERVATION_KEY
from shelfspark.sources.stored import VersionedTable


def compact_history(history: DataFrame, target: VersionedTable) -> DataFrame:
    """Write the history without failed, duplicate or conflicting rows and return a per-run audit."""
    target.replace(deduplicate_history(history), note="compaction")
    return compaction_audit(history, target.read())


def merge_folders(table: VersionedTable) -> None:
    """Compact each multi-folder partition into one folder to keep the transaction log small."""
    fragmented = {
        partition for partition, count in table.folder_counts().items() if count > 1
    }
    if fragmented:
        table.replace(table.read(fragmented), fragmented, note="folders merged")


def reclassify_history(
    history: DataFrame, target: VersionedTable, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Rewrite the history using the given title rules and return the changed rows."""
    corrected = recompute_derived_fields(history, rules)
    target.replace(corrected, note="reclassification")
    changes = corrected.select(*OBSERVATION_KEY, *DERIVED_FIELDS, "changed_columns")
    return filter_without_pushdown(changes, "changed_columns != ''")


def fill_from_detail_pages(
    history: DataFrame, pages: DataFrame, target: VersionedTable
) -> DataFrame:
    """Write the history enriched with deposits and sugar content, and return checkout prices."""
    enriched = attach_detail_facts(history, extract_detail_facts(pages))
    target.replace(enriched, note="facts from product pages", clustered=True)
    return compute_checkout_prices(enriched)
