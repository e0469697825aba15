"""Compare retailers on the same item: price rankings, assortment gaps and price cut responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    lower,
    nullif,
    rank,
    when,
)

from shelfspark.functions.money import to_cents, percent_change
from shelfspark.functions.times import utc_day
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import get_current_snapshot, ok_rows
from shelfspark.sources.schemas import FORMAT_KEY
from shelfspark.sources.workspace import materialize

ITEM_KEY = ["brand", "variant", "sugar_class", *FORMAT_KEY]
BRAND_KEY = ["market", "currency", "brand"]
ASSORTMENT_KEY = [
    *BRAND_KEY,
    "variant",
    "sugar_class",
    "container",
    "pack_count",
    "total_litres",
]


def filter_identified_items(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep fully identified items with a positive price per litre, and lowercase ``brand``."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return df.where(
        f"unit_price > 0 AND brand != 'Unknown' AND pack != 'Unknown' AND {keys_not_null}"
    ).withColumn("brand", lower("brand"))


def cross_retailer_comparison(history: DataFrame) -> DataFrame:
    """Rank retailers by current price per litre for each item sold by more than one retailer.

    Products are aggregated to one price per item and retailer before applying window functions.
    """
    keys = ["currency", *ITEM_KEY]
    item_window = Window.partitionBy(*keys)
    return (
        filter_identified_items(
            get_current_snapshot(history, [*keys, "unit_price"]), keys
        )
        .groupBy(*keys, "retailer")
        .agg(F.min("unit_price").alias("unit_price"))
        .withColumns(
            {
                "retailer_count": count("*").over(item_window),
                "price_rank": rank()
                .over(item_window.orderBy("unit_price"))
                .cast("long"),
                "cheapest_price": F.min("unit_price").over(item_window),
            }
        )
        .where("retailer_count > 1")
        .withColumn("gap_pct", percent_change("cheapest_price", "unit_price"))
    )


def range_gaps(
    history: DataFrame, current_days: int = 7, min_stockists: int = 2
) -> DataFrame:
    """Find packs sold by several retailers in a market but not by another that carries the brand.

    A product counts as sold if it was seen in the last ``current_days`` up to its retailer's latest
    observation. ``last_listed`` distinguishes delisted packs from those that were never listed.
    """
    snapshot = materialize(
        get_current_snapshot(history, [*ASSORTMENT_KEY, "unit_price", "scraped_at"])
    )
    latest_dates = snapshot.groupBy("retailer").agg(F.max(utc_day()).alias("last_day"))
    is_current = datediff("last_day", utc_day()) < current_days
    listings = materialize(
        null_safe_join(
            snapshot.dropna(subset=ASSORTMENT_KEY), latest_dates, ["retailer"]
        )
        .where("total_litres > 0 AND brand != 'Unknown'")
        .withColumn("brand", lower("brand"))
        .groupBy(*ASSORTMENT_KEY, "retailer")
        .agg(
            bool_or(is_current).alias("stocked"),
            F.min(when(is_current, nullif("unit_price", lit(0)))).alias("unit_price"),
            F.max(utc_day()).alias("last_listed"),
        )
    )
    stocked_listings = listings.where("stocked")
    packs = (
        stocked_listings.groupBy(*ASSORTMENT_KEY)
        .agg(
            expr("count(*) AS stocking_retailers"),
            expr("min(unit_price) lowest_unit_price"),
        )
        .where(col("stocking_retailers") >= min_stockists)
    )
    brand_retailers = stocked_listings.select(*BRAND_KEY, "retailer").distinct()
    retailer_counts = brand_retailers.groupBy(*BRAND_KEY).agg(
        count("*").alias("brand_retailers")
    )
    return (
        null_safe_join(
            null_safe_join(packs, retailer_counts, BRAND_KEY),
            brand_retailers,
            BRAND_KEY,
        )
        .join(listings, [*ASSORTMENT_KEY, "retailer"], "left")
        .where("stocked IS NOT TRUE")
        .selectExpr(
            *ASSORTMENT_KEY,
            "retailer",
            "stocking_retailers",
            "brand_retailers",
            "100 * stocking_retailers / brand_retailers AS distribution_pct",
            "lowest_unit_price",
            "last_listed",
        )
    )


def price_followers(
    history: DataFrame, cut_pct: int = 3, max_lag_days: int = 7
) -> DataFrame:
    """Measure how often and how quickly each retailer follows another's price cuts, per market.

    Each cut is exploded into the earlier dates for which it would be its retailer's first response.
    An equi-join on item and date then yields exactly the followed cuts, with no range filter.
    """
    keys = ["market", *ITEM_KEY]
    item_window = Window.partitionBy(*keys, "retailer").orderBy("date")
    price_cuts = materialize(
        filter_identified_items(ok_rows(history), keys)
        .groupBy(*keys, "retailer", utc_day().alias("date"))
        .agg(to_cents(F.min("unit_price")).alias("price"))
        .withColumn("old_price", lag("price").over(item_window))
        .where(f"price * 100 <= old_price * {100 - cut_pct}")
        .withColumn("days_since_cut", datediff("date", lag("date").over(item_window)))
        .drop("price", "old_price")
    )
    leader_cuts = price_cuts.selectExpr(*keys, "date", "retailer AS leader")
    follower_cuts = price_cuts.withColumn(
        "lag_days", expr(f"explode(sequence(1, least(days_since_cut, {max_lag_days})))")
    ).selectExpr(
        *keys, "date_sub(date, lag_days) AS date", "retailer AS follower", "lag_days"
    )
    leader_cut_counts = leader_cuts.groupBy("market", "leader").agg(
        count("*").alias("leader_cuts")
    )
    return (
        leader_cuts.join(follower_cuts, [*keys, "date"])
        .where("leader != follower")
        .groupBy("market", "leader", "follower")
        .agg(count("*").alias("followed_cuts"), avg("lag_days").alias("mean_lag_days"))
        .join(leader_cut_counts, ["market", "leader"])
    )
