"""Analyse day-to-day price changes per product.

The history is first aggregated to one row per product and day. This bounds each product's window
partition by the number of calendar days, regardless of how often the product was observed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    datediff,
    exp,
    expr,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

from shelfspark.functions.money import to_cents, mean_price_from_cents, percent_change
from shelfspark.operators.snapshot import (
    build_daily_timelines,
    get_daily_prices,
    ok_rows,
    product_date_window,
)
from shelfspark.sources.schemas import PRODUCT_KEY


def _with_previous_price(prices: DataFrame) -> DataFrame:
    window = product_date_window()
    return prices.withColumns(
        {
            "previous_date": lag("date").over(window),
            "old_price": lag("base_price").over(window),
        }
    )


def daily_price_panel(history: DataFrame) -> DataFrame:
    """Return a forward-filled price per product and calendar day, with a 7-day rolling mean."""
    window_7d = product_date_window().rowsBetween(-6, 0)
    return (
        get_daily_prices(history)
        .withColumn(
            "days_in_force", datediff(lead("date").over(product_date_window()), "date")
        )
        .withColumn(
            "age_days", expr("explode(sequence(0, coalesce(days_in_force, 1) - 1))")
        )
        .selectExpr(
            *PRODUCT_KEY, "date_add(date, age_days) AS date", "base_price", "age_days"
        )
        .withColumn(
            "mean_7d",
            mean_price_from_cents(
                F.sum(to_cents("base_price")).over(window_7d),
                count("*").over(window_7d),
            ),
        )
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return every shelf price change, with the number of days the old price was in effect."""
    return (
        _with_previous_price(get_daily_prices(history))
        .where("NOT base_price <=> old_price")
        .select(
            *PRODUCT_KEY,
            "date",
            "previous_date",
            "old_price",
            col("base_price").alias("new_price"),
            percent_change("old_price", "base_price").alias("change_pct"),
            datediff("date", lag("date").over(product_date_window())).alias(
                "days_held"
            ),
        )
        .where("old_price IS NOT NULL")
    )


def build_price_spells(prices: DataFrame) -> DataFrame:
    """Collapse daily prices into spells: validity intervals with a constant price (SCD Type 2)."""
    interval_cols = {
        "valid_from": col("date"),
        "last_seen": col("date"),
        "days_observed": lit(1),
    }
    return merge_adjacent_spells(prices.withColumns(interval_cols))


def merge_adjacent_spells(intervals: DataFrame) -> DataFrame:
    """Merge consecutive intervals with the same price into spells. Intervals must not overlap."""
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    return (
        intervals.withColumn("old_price", lag("base_price").over(window))
        .withColumn("spell", expr("count_if(base_price != old_price)").over(window))
        .groupBy(*PRODUCT_KEY, "spell", "base_price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_observed").alias("days_observed"),
        )
        .withColumn("valid_to", lead("valid_from").over(window))
        .select(
            *PRODUCT_KEY,
            "valid_from",
            "valid_to",
            "last_seen",
            "base_price",
            "days_observed",
        )
    )


def price_index(history: DataFrame) -> DataFrame:
    """Compute a chained price index per retailer, starting at 100.

    Each link is the geometric mean of the price ratios of products priced on both the current day
    and the retailer's previous observed day, so listings and delistings do not affect the index.
    """
    retailer_window = Window.partitionBy("retailer").orderBy("date")
    # For each day, only the group with the latest previous_date can contain matched products.
    return (
        _with_previous_price(get_daily_prices(history))
        .groupBy("retailer", "date", "previous_date")
        .agg(
            expr("count(*) AS products"),
            expr("avg(ln(base_price / old_price)) AS growth"),
        )
        .groupBy("retailer", "date")
        .agg(expr("max(struct(previous_date, products, growth)) AS recent"))
        .withColumn(
            "matched", col("recent.previous_date") == lag("date").over(retailer_window)
        )
        .withColumn("growth", expr("if(matched, recent.growth, 0)"))
        .select(
            "retailer",
            "date",
            expr("if(matched, recent.products, 0) AS matched_products"),
            exp("growth").alias("link"),
            (exp(F.sum("growth").over(retailer_window)) * 100).alias("price_index"),
        )
    )


def price_outliers(
    history: DataFrame, days: int = 7, factor: int = 3, min_neighbours: int = 3
) -> DataFrame:
    """Return daily prices that differ from the rolling median by a ratio greater than ``factor``.

    The median covers ``days`` days before and after each price, excluding the price itself.
    """
    window = product_date_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbour_prices = concat(
        collect_list("price").over(window.rangeBetween(-days, -1)),
        collect_list("price").over(window.rangeBetween(1, days)),
    )
    median = "(get(nearby, int((neighbours - 1) / 2)) + get(nearby, int(neighbours / 2))) / 2"
    # Few products have a price range this wide, and only those need the sliding windows.
    has_wide_range = (
        F.max("price").over(full_window) > F.min("price").over(full_window) * factor
    )
    return (
        get_daily_prices(history)
        .withColumn("price", to_cents("base_price"))
        .withColumn("suspect", has_wide_range)
        .where("suspect")
        .withColumn("nearby", sort_array(neighbour_prices))
        .withColumn("neighbours", size("nearby"))
        .withColumn("usual", expr(median))
        .where(f"neighbours >= {min_neighbours}")
        .where(f"price > usual * {factor} OR price * {factor} < usual")
        .selectExpr(
            *PRODUCT_KEY,
            "date",
            "base_price",
            "usual / 100 AS usual_price",
            "neighbours",
            "price / usual AS ratio",
        )
    )


def shrinking_packs(history: DataFrame) -> DataFrame:
    """Detect shrinkflation: days when a product's title changed, volume fell and unit price rose."""
    valid_rows = ok_rows(history).where(
        "title IS NOT NULL AND total_litres > 0 AND unit_price > 0"
    )
    value_cols = ["title", "total_litres", "unit_price"]
    return (
        build_daily_timelines(valid_rows, value_cols)
        .withColumn("old", lag(struct(*value_cols)).over(product_date_window()))
        .where("title != old.title AND total_litres < old.total_litres")
        .where("unit_price > old.unit_price")
        .selectExpr(
            *PRODUCT_KEY,
            "date",
            "old.title AS old_title",
            "title AS new_title",
            "old.total_litres AS old_litres",
            "total_litres AS new_litres",
            "old.unit_price AS old_unit_price",
            "unit_price AS new_unit_price",
            "100 * (old.total_litres - total_litres) / old.total_litres AS shrink_pct",
        )
    )
