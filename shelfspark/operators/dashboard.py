"""Build the KPIs, tables and chart data for the dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, row_number

from shelfspark.functions.labels import format_label, series_label
from shelfspark.functions.money import price_sum, round_ratio
from shelfspark.functions.times import format_iso_timestamp, midnight_epoch
from shelfspark.operators.promotions import IS_PROMOTED
from shelfspark.operators.relational import scalar_aggregate, with_row_number
from shelfspark.operators.snapshot import get_current_snapshot, snapshot_sort_order
from shelfspark.operators.spread import (
    COMPARED_SUGAR_CLASSES,
    get_latest_comparable,
    format_sort_order,
    compute_spread,
)
from shelfspark.operators.trend import trend_sort_order, compute_trend_points
from shelfspark.sources.report import Report
from shelfspark.sources.schemas import FORMAT_KEY, PRODUCT_KEY


def format_report(snapshot: DataFrame, spread: DataFrame, trend: DataFrame) -> Report:
    """Sort the three report slices, with timestamps as ISO strings and dates as epoch seconds."""
    return Report(
        snapshot.orderBy(*snapshot_sort_order()).withColumn(
            "scraped_at", format_iso_timestamp("scraped_at")
        ),
        spread.orderBy(*format_sort_order()),
        trend.orderBy(*trend_sort_order()).withColumn("date", midnight_epoch("date")),
    )


def build_report(history: DataFrame) -> Report:
    """Build the report from the full price history."""
    spread = compute_spread(get_latest_comparable(history))
    return format_report(
        get_current_snapshot(history), spread, compute_trend_points(history)
    )


def flatten_report(report: Report) -> DataFrame:
    """Union all report records into one DataFrame, tagging each with its ``slice`` name."""
    latest, spread, trend = (
        df.select(lit(name).alias("slice"), "*")
        for name, df in report._asdict().items()
    )
    return latest.unionByName(spread, True).unionByName(trend, True)


def _join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def snapshot_summary(snapshot: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return tracked and promoted SKU counts, the latest scrape time and any ``extra_aggs``."""
    return snapshot.agg(
        expr("count(*) AS skus_tracked"),
        expr("max(try_cast(scraped_at AS timestamp)) AS last_updated"),
        expr(f"count_if({IS_PROMOTED}) AS promoted_skus"),
        *extra_aggs,
    )


def spread_kpis(spread: DataFrame) -> DataFrame:
    """Return the number of formats compared, the mean positive spread and the maximum spread."""
    spread_tenths = expr("if(spread_pct > 0, rint(spread_pct * 10), NULL)")
    return spread.agg(
        count("*").alias("formats_compared"),
        round_ratio(F.sum(spread_tenths), count(spread_tenths) * 10, 1).alias(
            "avg_spread_pct"
        ),
        expr("coalesce(max(coalesce(spread_pct, 0)), 0) AS max_spread_pct"),
    )


def dashboard_kpis(report: Report, *snapshot_aggs: Column) -> DataFrame:
    """Compute the dashboard KPIs as a single row, using only the report.

    Any additional ``snapshot_aggs`` are computed in the same scan of the snapshot.
    """
    summary = snapshot_summary(report.latest, *snapshot_aggs)
    return _join_single_rows(summary, spread_kpis(report.sugar_tax_spread))


def compute_report_metrics(report: Report) -> DataFrame:
    """Return the KPIs and control totals that let consumers verify the report is complete."""
    kpis = dashboard_kpis(report, price_sum("base_price").alias("latest_price_sum"))
    kpi_columns = kpis.drop("latest_price_sum").columns
    trend_totals = report.trend.selectExpr(
        "count(*) AS trend_rows", "coalesce(sum(base_price), 0) AS trend_price_sum"
    )
    return _join_single_rows(
        kpis.select(*kpi_columns, "latest_price_sum"), trend_totals
    )


def spread_ranking(spread: DataFrame) -> DataFrame:
    """Rank formats by spread, adding a label, a highlight flag and a relative bar length."""
    spread_pct = expr("coalesce(spread_pct, 0)")
    formats = spread.select(*FORMAT_KEY, "spread_pct")
    ranked = with_row_number(formats, [], [spread_pct.desc(), *format_sort_order()])
    bar_scale = scalar_aggregate(ranked, greatest(F.max(F.abs(spread_pct)), lit(1.0)))
    return ranked.select(
        "position",
        *FORMAT_KEY,
        format_label().alias("label"),
        "spread_pct",
        (spread_pct > 0.05).alias("is_positive"),
        (F.abs(spread_pct) / bar_scale).alias("bar_share"),
    )


def filter_ladder_products(snapshot: DataFrame) -> DataFrame:
    """Keep unflavoured full-sugar and zero-sugar products that have a price per litre."""
    return snapshot.where(
        f"sugar_class IN {COMPARED_SUGAR_CLASSES} AND unit_price IS NOT NULL AND is_flavoured IS NOT TRUE"
    )


def price_ladder(snapshot: DataFrame) -> DataFrame:
    """Rank the core products by pack size, largest first."""
    products = filter_ladder_products(snapshot).select(
        *PRODUCT_KEY,
        series_label().alias("label"),
        "sugar_class",
        "total_litres",
        "unit_price",
    )
    sort_order = [
        expr("coalesce(total_litres, 0)").desc(),
        "sugar_class",
        "unit_price",
        *PRODUCT_KEY,
    ]
    return with_row_number(products, [], sort_order).select(
        "position", *products.columns
    )


def trend_series(trend: DataFrame) -> DataFrame:
    """Number the trend points by date within each labelled series."""
    series_window = Window.partitionBy("label")
    ordered_window = series_window.orderBy(*trend_sort_order())
    return trend.withColumn("label", series_label()).select(
        "label",
        row_number().over(ordered_window).cast("long").alias("point_no"),
        count("*").over(series_window).alias("series_points"),
        "date",
        midnight_epoch("date").alias("epoch_seconds"),
        "base_price",
    )


def trend_extent(trend: DataFrame) -> DataFrame:
    """Return the trend's date and price ranges. A trend line requires at least two dates."""
    return trend.selectExpr(
        "count(DISTINCT date) AS trend_days",
        "count(DISTINCT date) >= 2 AS has_trend",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "min(base_price) AS min_base_price",
        "max(base_price) AS max_base_price",
    )


def chart_ranges(trend: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the axis ranges of the trend chart and the price ladder as a single row."""
    max_unit_price = filter_ladder_products(snapshot).selectExpr(
        "max(unit_price) AS max_unit_price"
    )
    return _join_single_rows(trend_extent(trend), max_unit_price)
