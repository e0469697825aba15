"""Monitor the scraper: catalog coverage, outages, request pacing and markup drift.

Pages are aggregated to one row per run before applying any window over a retailer's runs.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    window,
)

from shelfspark.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    utc_day,
)
from shelfspark.operators.cards import IS_SUCCESSFUL_FETCH, extract_cards, with_price
from shelfspark.operators.timelines import with_previous_non_null
from shelfspark.sources.schemas import RUN_KEY

IS_BLOCKED = "http_status = 403"
# Minimum delay between requests for retailers that are missing from the catalog.
DEFAULT_DELAY_SECONDS = 3


def _run_window() -> WindowSpec:
    return Window.partitionBy("retailer").orderBy("started_at", "run_id")


def _seconds_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}"


def catalog_coverage(pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Count the retailer's fetched, failed and missing search terms for each run."""
    planned_terms = search_terms.selectExpr("retailer", "query_idx", "true AS planned")
    planned_counts = planned_terms.groupBy("retailer").agg(
        count("*").alias("planned_terms")
    )
    return (
        pages.groupBy(*RUN_KEY, "query_idx")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr(f"bool_or({IS_SUCCESSFUL_FETCH}) AS fetched"),
        )
        .join(planned_terms, ["retailer", "query_idx"], "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count_if(planned AND fetched) AS fetched_terms"),
            F.expr("count_if(planned AND NOT fetched) AS failed_terms"),
            F.expr("count_if(planned IS NULL) AS unplanned_terms"),
            F.expr("sum(pages - 1) AS extra_pages"),
        )
        .join(planned_counts, "retailer", "left")
        .fillna(0, ["planned_terms"])
        .selectExpr(
            *RUN_KEY,
            "planned_terms",
            "fetched_terms",
            "failed_terms",
            "planned_terms - fetched_terms - failed_terms AS missing_terms",
            "unplanned_terms",
            "extra_pages",
        )
    )


def fetch_outages(pages: DataFrame) -> DataFrame:
    """Return each retailer's streaks of runs with no successful fetch, with their recovery times."""
    run_window = _run_window()
    return (
        pages.groupBy(*RUN_KEY)
        .agg(
            F.expr("min(scraped_at) AS started_at"),
            F.expr(f"bool_or({IS_SUCCESSFUL_FETCH}) AS is_up"),
            F.expr("count(*) AS pages"),
            F.expr(f"count_if({IS_BLOCKED}) AS blocked_pages"),
        )
        .withColumns(
            {
                "run_no": row_number().over(run_window),
                "outage": count_if("is_up").over(run_window),
                "next_start": lead("started_at").over(run_window),
            }
        )
        .where("NOT is_up")
        .groupBy("retailer", "outage")
        .agg(
            min_by("run_id", "run_no").alias("first_run_id"),
            max_by("run_id", "run_no").alias("last_run_id"),
            F.min("started_at").alias("started_at"),
            count("*").alias("runs"),
            F.sum("pages").alias("pages"),
            F.sum("blocked_pages").alias("blocked_pages"),
            max_by("next_start", "run_no").alias("recovered_at"),
        )
        .drop("outage")
    )


def request_pacing_audit(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compare the intervals between each run's requests with the retailer's minimum delay.

    A page ingested twice counts as one request. Requests with equal timestamps are 0 seconds apart.
    """
    request_counts = pages.groupBy(*RUN_KEY, "scraped_at").agg(
        count_distinct("query_idx").alias("requests")
    )
    duration = _seconds_between("min(scraped_at)", "max(scraped_at)")
    return (
        with_previous_non_null(
            request_counts, RUN_KEY, ["scraped_at"], "scraped_at", MINUTE_SECONDS
        )
        .withColumn("gap", F.expr(_seconds_between("preceding", "scraped_at")))
        .join(
            retailers.selectExpr("retailer", "delay_min_seconds AS pause"),
            "retailer",
            "left",
        )
        .fillna(DEFAULT_DELAY_SECONDS, ["pause"])
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr(
                "count_if(gap < pause) + sum(if(pause > 0, requests - 1, 0)) AS too_fast"
            ),
            F.expr("min(if(requests > 1, 0, gap)) AS min_gap_seconds"),
            F.expr(f"try_divide({duration}, sum(requests) - 1) AS mean_gap_seconds"),
            utc_day(F.min("scraped_at")).alias("date"),
        )
        .withColumn(
            "runs_that_day", count("*").over(Window.partitionBy("retailer", "date"))
        )
        .drop("date")
    )


def markup_drift(pages: DataFrame) -> DataFrame:
    """Count cards per run, alerting if priced cards per successful page fell by more than half."""
    alert_condition = """CAST(priced_cards AS decimal(18,0)) * previous.good_pages * 2
        < CAST(previous.priced_cards AS decimal(18,0)) * good_pages"""
    count_exprs = {
        "good_pages": "count_if(coalesce(card_pos, 0) = 0)",
        "empty_pages": "count_if(card_pos IS NULL)",
        "cards": "count(card_pos)",
        "priced_cards": "count(base_price)",
    }
    return (
        with_price(extract_cards(pages, keep_empty_pages=True))
        .groupBy(*RUN_KEY)
        .agg(
            F.min("scraped_at").alias("started_at"),
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        )
        .withColumn("previous", lag(struct(*count_exprs)).over(_run_window()))
        .selectExpr(
            *RUN_KEY,
            *count_exprs,
            "previous.priced_cards / previous.good_pages AS previous_yield",
            f"coalesce({alert_condition}, false) AS is_alert",
        )
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count successful, blocked and late pages per retailer and UTC hour. Supports streaming."""
    is_late = f"{_seconds_between('scraped_at', 'landed_at')} > {HOUR_SECONDS}"
    return (
        pages.groupBy("retailer", window("scraped_at", "1 hour").alias("hour_start"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr(f"count_if({IS_SUCCESSFUL_FETCH}) AS good_pages"),
            F.expr(f"count_if({IS_BLOCKED}) AS blocked_pages"),
            F.expr(f"count_if({is_late}) AS late_pages"),
        )
        .withColumns(
            {"hour_start": col("hour_start.start"), "is_down": F.expr("good_pages = 0")}
        )
    )
