"""Queries for monitoring the catalog and scraper health."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import catalog, collection, term_cover
from shelfspark.operators.admission import filter_eligible_cards
from shelfspark.sources.tables import read_for_parsing, read_table, read_tables


def search_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search URL for each retailer and search term in the catalog."""
    return catalog.search_targets(
        *read_tables(spark, data_dir, "search_terms", "retailers")
    )


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog misconfigurations that would silently waste requests or drop products."""
    tables = read_tables(spark, data_dir, "retailers", "search_terms", "allowed_brands")
    return catalog.validate_catalog(*tables)


def search_term_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of search terms per retailer that covers every tracked SKU."""
    eligible_cards = filter_eligible_cards(
        *read_tables(spark, data_dir, "product_cards", "allowed_brands")
    )
    return term_cover.search_term_cover(eligible_cards)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, failed and missing catalog search terms per run."""
    tables = read_tables(spark, data_dir, "listing_pages", "search_terms")
    return collection.catalog_coverage(*tables)


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when every request to a retailer failed, with their recovery times."""
    return collection.fetch_outages(read_table(spark, data_dir, "listing_pages"))


def request_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run against the agreed request delay and the limit of one run per day."""
    tables = read_tables(spark, data_dir, "listing_pages", "retailers")
    return collection.request_pacing_audit(*tables)


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute priced cards per successful page by run, flagging drops that suggest a redesign."""
    return collection.markup_drift(read_for_parsing(spark, data_dir, "listing_pages"))
