"""Queries for promotions, price changes, competition and product pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import (
    competition,
    details,
    pack_sizes,
    price_moves,
    promotions,
    rollups,
)
from shelfspark.sources.schemas import OBSERVATION_KEY
from shelfspark.sources.tables import read_for_parsing, read_history


def promo_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer type, effective price and discount depth of each promoted observation."""
    return promotions.promo_depth(read_for_parsing(spark, data_dir, "price_history"))


def free_unit_promo_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective pack price and discount for offers like "3 for 2" or "Buy 2 get 1 free"."""
    return promotions.free_unit_promo_depth(
        read_for_parsing(spark, data_dir, "price_history")
    )


def promo_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each product is on promotion."""
    return promotions.promo_frequency(read_history(spark, data_dir))


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's contiguous promotion periods and the gaps between them."""
    return promotions.promo_episodes(read_history(spark, data_dir))


def promo_prior_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each promotion's reference price exceeds the prior 30-day minimum."""
    return promotions.promo_prior_price(read_history(spark, data_dir))


def frequent_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotion texts that each account for at least 1% of a market's promoted rows."""
    return rollups.frequent_promotions(read_history(spark, data_dir))


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily price series per product, with a seven-day moving average."""
    return price_moves.daily_price_panel(read_history(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelf price change, with its size and the duration of the previous price."""
    return price_moves.price_changes(read_history(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per retailer, unaffected by assortment changes."""
    return price_moves.price_index(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely scraping errors: prices above 3x or below one third of the typical price."""
    return price_moves.price_outliers(read_history(spark, data_dir))


def shrinking_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shrinkflation: packs whose size decreased while their price per litre increased."""
    return price_moves.shrinking_packs(read_history(spark, data_dir))


def cross_retailer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by current price per litre for each item, with the gap to the cheapest."""
    return competition.cross_retailer_comparison(read_history(spark, data_dir))


def range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs that same-market competitors sell but a retailer of the brand lacks or delisted."""
    return competition.range_gaps(read_history(spark, data_dir))


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify retailers that follow a competitor's price cuts within a week, and their lag."""
    return competition.price_followers(read_history(spark, data_dir))


def pack_size_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs that cost more per litre than a retailer's smaller pack of the same drink."""
    return pack_sizes.pack_size_inversions(read_history(spark, data_dir))


def multipack_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multipack's saving per litre versus a single unit at the same retailer."""
    return pack_sizes.multipack_savings(read_history(spark, data_dir))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report newly listed, relisted and delisted products per retailer and week."""
    return rollups.assortment_changes(read_history(spark, data_dir))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of price, assortment and promotion metrics by week, retailer and sugar class."""
    return rollups.price_cube(read_history(spark, data_dir))


def approx_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts per market, daily and over a trailing 28-day window."""
    return rollups.approx_product_counts(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly 10th, 50th and 90th percentiles of the price per litre."""
    return rollups.approx_price_quantiles(read_history(spark, data_dir))


def extract_detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, prices, deposit and sugar content from successfully fetched product pages."""
    pages = read_for_parsing(spark, data_dir, "detail_pages")
    return details.extract_detail_facts(pages).drop(*OBSERVATION_KEY)


def extract_detail_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dated offers from product pages and flag whether each was valid at scrape time."""
    return details.extract_detail_offers(
        read_for_parsing(spark, data_dir, "detail_pages")
    )


def sugar_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose title-derived sugar class contradicts their page's nutrition table."""
    facts = details.extract_detail_facts(
        read_for_parsing(spark, data_dir, "detail_pages")
    )
    return details.sugar_class_conflicts(read_history(spark, data_dir), facts)
