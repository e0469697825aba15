"""Audit the history's data quality, deduplicate it and recompute outdated derived fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnull, struct, xxhash64

from shelfspark.functions.money import to_cents, price_sum
from shelfspark.functions.times import utc_day
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.operators.cards import with_tags, with_volume
from shelfspark.operators.key_filter import split_possible_duplicates
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import IS_OK, get_latest_mostly_unique, ok_rows
from shelfspark.sources.schemas import (
    HISTORY_SCHEMA,
    OBSERVATION_KEY,
    PRODUCT_KEY,
    RUN_KEY,
)

REQUIRED_FIELDS = (
    "brand",
    "variant",
    "sugar_class",
    "pack",
    "container",
    "title",
    "base_price",
    "pack_count",
    "is_flavoured",
)
DERIVED_FIELDS = (
    "variant",
    "sugar_class",
    "container",
    "is_flavoured",
    "pack_count",
    "total_litres",
    "unit_price",
)
# Failure conditions for OK rows. Volume is in ten-thousandths of a litre for exact comparison.
ROW_CHECKS = {
    "missing_field": " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS),
    "no_source": "coalesce(source_url, '') = ''",
    "zero_price": "base_price = 0",
    "no_volume": "coalesce(total_litres, 0) = 0",
    "unit_mismatch": "volume > 0 AND abs(unit_cents * volume - base_cents * 10000) > volume",
    "catalog_mismatch": "in_catalog IS NULL",
}


def compute_run_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per run for load reconciliation. Spark prunes unselected totals."""
    return history.groupBy(*RUN_KEY).agg(
        count("*").alias("stored_rows"),
        expr(f"count_if({IS_OK}) AS ok_rows"),
        count_distinct("product_id").alias("products"),
        price_sum("base_price").alias("price_sum"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def compare_run_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the pre-load and post-load row counts and the price sum for each run in ``after``."""
    totals_before = compute_run_totals(before).selectExpr(
        *RUN_KEY, "stored_rows AS rows_before"
    )
    totals_after = compute_run_totals(after).selectExpr(
        *RUN_KEY, "stored_rows AS rows_after", "price_sum"
    )
    return totals_before.join(totals_after, RUN_KEY, "right").fillna(0, ["rows_before"])


def history_quality_audit(history: DataFrame, retailers: DataFrame) -> DataFrame:
    """Count checked and failed rows per retailer and check. Shuffles keys, never full rows."""
    join_keys = ["retailer", "market", "currency"]
    failure_counts = {
        "not_ok": f"count_if(NOT {IS_OK})",
        **{
            name: f"count_if({IS_OK} AND ({condition}))"
            for name, condition in ROW_CHECKS.items()
        },
    }
    check_names = [*failure_counts, "repeated_key"]
    key_counts = ok_rows(history).groupBy("retailer")
    key_counts = key_counts.agg(
        expr("count(DISTINCT product_id, scraped_at) AS moments")
    )
    return (
        history.join(
            retailers.selectExpr(*join_keys, "true AS in_catalog"), join_keys, "left"
        )
        .withColumns(
            {
                "volume": expr("rint(total_litres * 10000)"),
                "unit_cents": to_cents("unit_price"),
                "base_cents": to_cents("base_price"),
            }
        )
        .groupBy("retailer")
        .agg(
            expr("count(*) AS all_rows"),
            expr(f"count_if({IS_OK}) AS ok_rows"),
            *(
                expr(count_sql).alias(name)
                for name, count_sql in failure_counts.items()
            ),
        )
        .join(key_counts, "retailer", "left")
        .withColumn("repeated_key", expr("ok_rows - coalesce(moments, 0)"))
        .unpivot(
            ["retailer", "all_rows", "ok_rows"],
            check_names,
            "check_name",
            "failed_rows",
        )
        .withColumn(
            "checked_rows", expr("if(check_name = 'not_ok', all_rows, ok_rows)")
        )
        .select("retailer", "check_name", "checked_rows", "failed_rows")
    )


def stale_products(history: DataFrame, days: int = 7) -> DataFrame:
    """Return products last seen at least ``days`` days before their retailer's latest observation.

    The current snapshot never drops a product, so stale prices are still included in reports.
    """
    products = ok_rows(history).groupBy(*PRODUCT_KEY)
    products = products.agg(utc_day(F.max("scraped_at")).alias("last_seen"))
    retailers = products.groupBy("retailer").agg(
        F.max("last_seen").alias("last_collected")
    )
    return (
        null_safe_join(products, retailers, ["retailer"])
        .selectExpr(
            *PRODUCT_KEY,
            "last_seen",
            "datediff(last_collected, last_seen) AS days_unseen",
        )
        .where(f"days_unseen >= {days}")
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep one OK row per product and timestamp, using the current snapshot's tie-breaking."""
    value_cols = [name for name in HISTORY_SCHEMA.names if name not in OBSERVATION_KEY]
    return get_latest_mostly_unique(
        ok_rows(history), OBSERVATION_KEY, value_cols
    ).select(*HISTORY_SCHEMA.names)


def compaction_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the failed rows, exact duplicates and conflicts removed by compaction, per run.

    Only rows with the same product and timestamp can be duplicates. They are compared by a 64-bit
    hash to avoid shuffling wide rows.
    """
    counts_after = compute_run_totals(after).selectExpr(
        *RUN_KEY, "stored_rows AS rows_after"
    )
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*HISTORY_SCHEMA.names, *map(isnull, HISTORY_SCHEMA.names))
    _, possible_duplicates = split_possible_duplicates(ok_rows(before), OBSERVATION_KEY)
    duplicate_counts = (
        possible_duplicates.groupBy(*OBSERVATION_KEY, "run_id", row_hash)
        .agg(expr("count(*) - 1 AS repeats"))
        .select(*RUN_KEY, "repeats")
    )
    return (
        before.selectExpr(*RUN_KEY, "status", "1 AS copies")
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            expr("sum(copies) AS rows_before"),
            expr(f"count_if({IS_OK}) AS ok_rows"),
            expr("coalesce(sum(repeats), 0) AS exact_repeats"),
        )
        .join(counts_after, RUN_KEY, "left")
        .fillna(0, ["rows_after"])
        .selectExpr(
            *RUN_KEY,
            "rows_before",
            "rows_before - ok_rows AS not_ok",
            "exact_repeats",
            "ok_rows - exact_repeats - rows_after AS conflicts",
            "rows_after",
        )
    )


def recompute_derived_fields(
    history: DataFrame, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the history with derived fields recomputed for every OK row that has a title.

    ``changed_columns`` lists the fields whose values changed, and is empty if none did.
    """
    with_old_values = history.withColumn("_old", struct(*DERIVED_FIELDS))
    recomputed = with_volume(with_tags(with_old_values, "title", rules), "title")
    is_eligible = f"{IS_OK} AND title IS NOT NULL"
    updates = {
        name: expr(f"if({is_eligible}, {name}, _old.{name})") for name in DERIVED_FIELDS
    }
    changes_sql = ", ".join(
        f"if({name} <=> _old.{name}, NULL, '{name}')" for name in sorted(DERIVED_FIELDS)
    )
    return recomputed.withColumns(updates).selectExpr(
        *history.columns, f"concat_ws(',', {changes_sql}) AS changed_columns"
    )
