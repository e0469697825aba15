"""Dashboard queries: the current snapshot, sugar spread, price trend and chart data."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.labels import format_label, series_label
from shelfspark.operators import dashboard, levies, snapshot, spread, trend
from shelfspark.sources.report import Report, read_report, write_report
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.tables import read_history, read_table
from shelfspark.sources.workspace import new_workspace_path


def _publish_and_read_report(spark: SparkSession, data_dir: str) -> Report:
    path = new_workspace_path(spark, "report")
    write_report(dashboard.build_report(read_history(spark, data_dir)), path)
    return read_report(spark, path)


def _shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.get_current_snapshot(read_history(spark, data_dir))


def _load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.compute_trend_points(read_history(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per product, ordered by sugar class and price per litre."""
    return snapshot.latest_prices(read_history(spark, data_dir))


def sugar_tax_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-litre premium of full-sugar over zero-sugar for pack formats with both."""
    return spread.sugar_tax_spread(read_history(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the shelf and per-litre prices of unflavoured drinks by day, variant and pack."""
    return trend.daily_trend(read_history(spark, data_dir))


def format_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average full-sugar and zero-sugar prices per litre by format, including unpaired formats."""
    return spread.format_class_means(read_history(spark, data_dir))


def spread_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sugar spread within each retailer, currency and brand."""
    return spread.spread_by_retailer(read_history(spark, data_dir)).drop("as_of")


def spread_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sugar spread by currency and normalised pack size."""
    return spread.spread_by_size(read_history(spark, data_dir))


def spread_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sugar spread as of the end of each day in the history."""
    return spread.spread_by_day(read_history(spark, data_dir))


def promo_adjusted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sugar spread after promotions with the spread at shelf prices."""
    return spread.promo_adjusted_spread(read_history(spark, data_dir))


def price_matched_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with equal full-sugar and zero-sugar prices by retailer and format."""
    return spread.price_matched_packs(read_history(spark, data_dir))


def levy_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's like-for-like spread as a share of the applicable levy."""
    return levies.levy_pass_through(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "retailers"),
        read_table(spark, data_dir, "levy_rates"),
    )


def levy_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each levy change's effect on full-sugar prices relative to zero-sugar prices."""
    levy_rates = read_table(spark, data_dir, "levy_rates")
    return levies.levy_change_effect(read_history(spark, data_dir), levy_rates)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report, then read back and return the records of its three slices."""
    return dashboard.flatten_report(_publish_and_read_report(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report and compute the dashboard KPIs from it."""
    return dashboard.dashboard_kpis(_publish_and_read_report(spark, data_dir))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tracked SKUs and the latest observation timestamp."""
    return dashboard.snapshot_summary(_shelf(spark, data_dir)).drop("promoted_skus")


def promoted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products whose latest observation has a promotion."""
    return dashboard.snapshot_summary(_shelf(spark, data_dir)).select("promoted_skus")


def spread_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of formats compared, the mean positive spread and the maximum spread."""
    return dashboard.spread_kpis(sugar_tax_spread(spark, data_dir))


def spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank formats by descending spread, with labels and bar lengths for the spread table."""
    return dashboard.spread_ranking(sugar_tax_spread(spark, data_dir))


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price per litre of core products, ordered by descending pack size."""
    return dashboard.price_ladder(_shelf(spark, data_dir))


def pack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product's display labels for the spread table and charts."""
    labels = [
        format_label().alias("format_label"),
        series_label().alias("series_label"),
    ]
    return _shelf(spark, data_dir).select(*PRODUCT_KEY, *labels)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend as labelled series with points ordered by date."""
    return dashboard.trend_series(_load_trend(spark, data_dir))


def chart_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart axis ranges and whether there is enough history to plot a trend."""
    return dashboard.chart_ranges(_load_trend(spark, data_dir), _shelf(spark, data_dir))


def trend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days in the trend and whether there are enough to plot it."""
    return dashboard.trend_extent(_load_trend(spark, data_dir)).select(
        "trend_days", "has_trend"
    )


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and price ranges for the trend chart and price ladder."""
    return chart_ranges(spark, data_dir).drop("trend_days", "has_trend")
