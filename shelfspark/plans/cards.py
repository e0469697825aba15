"""Queries that transform pages and cards into records, as individual steps or end to end."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.refresh import dry_run_refresh
from shelfspark.operators import admission, cards, records
from shelfspark.sources.schemas import RUN_KEY
from shelfspark.sources.tables import read_catalog, read_for_parsing, read_table
from shelfspark.sources.workspace import materialize

CARD_FIELDS = ["card_pos", "sku", "raw_text", "brand", "promo", "url"]
ADMITTED_COLUMNS = [*RUN_KEY, "sku", "card_id", "query_idx", "card_pos", "base_price"]


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "listing_pages")


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_cards")


def _read_eligible_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    allowed_brands = read_table(spark, data_dir, "allowed_brands")
    return admission.filter_eligible_cards(_read_cards(spark, data_dir), allowed_brands)


def _read_parsed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.with_name_and_pack(cards.with_price(_read_cards(spark, data_dir)))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product cards (SKU, text, brand, promotion and URL) from successful search pages."""
    return cards.extract_cards(_read_pages(spark, data_dir)).select(
        "page_id", *CARD_FIELDS
    )


def parse_card_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's product name, pack description and shelf price."""
    return _read_parsed_cards(spark, data_dir).select(
        "card_id", "name", "pack", "base_price"
    )


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's shelf price: the first euro amount with two decimal places."""
    return parse_card_text(spark, data_dir).select("card_id", "base_price")


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's product name: the text before the first comma."""
    return parse_card_text(spark, data_dir).select("card_id", "name")


def extract_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's pack description: the first parenthesised text in its name."""
    return parse_card_text(spark, data_dir).select("card_id", "pack")


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each card's sugar class, variant, container and flags from keywords in its name."""
    tag_columns = [
        "sugar_class",
        "variant",
        "container",
        "is_flavoured",
        "is_caffeine_free",
    ]
    return cards.with_tags(_read_parsed_cards(spark, data_dir)).select(
        "card_id", *tag_columns
    )


def tag_sugar_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's sugar class: zero, diet or full."""
    return classify_titles(spark, data_dir).select("card_id", "sugar_class")


def tag_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's variant. Flavour keywords take precedence over sugar keywords."""
    return classify_titles(spark, data_dir).select("card_id", "variant")


def tag_flavoured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cards for flavoured drinks, which are excluded from like-for-like metrics."""
    return classify_titles(spark, data_dir).select("card_id", "is_flavoured")


def tag_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's container type: Can, Glass or PET."""
    return classify_titles(spark, data_dir).select("card_id", "container")


def price_per_litre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's unit count, total litres and price per litre, to compare pack sizes."""
    cards_with_volume = cards.with_volume(_read_parsed_cards(spark, data_dir))
    return cards_with_volume.select(
        "card_id", "base_price", "pack_count", "total_litres", "unit_price"
    )


def multipack_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of units in each card's pack."""
    return price_per_litre(spark, data_dir).select("card_id", "pack_count")


def unit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's volume per unit in litres."""
    return cards.with_volume(_read_parsed_cards(spark, data_dir)).select(
        "card_id", "unit_litres"
    )


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's total pack volume in litres."""
    return price_per_litre(spark, data_dir).select("card_id", "total_litres")


def filter_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter cards by their retailer's brand allowlist. Retailers without one keep all cards."""
    allowed_brands = read_table(spark, data_dir, "allowed_brands")
    allowed_cards = admission.filter_brands(
        _read_cards(spark, data_dir), allowed_brands
    )
    return allowed_cards.select("card_id", "retailer", "brand")


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's parsed price, dropping cards without one."""
    return admission.drop_unpriced(_read_cards(spark, data_dir)).select(
        "card_id", "base_price"
    )


def attach_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card with its retailer's market and currency from the catalog."""
    retailers = read_table(spark, data_dir, "retailers")
    enriched = records.attach_retailer(_read_cards(spark, data_dir), retailers)
    return enriched.select("card_id", "retailer", "market", "currency")


def first_seen_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate priced cards of allowed brands, keeping the first per run and SKU."""
    return admission.get_first_card_per_sku(
        _read_eligible_cards(spark, data_dir)
    ).select(*ADMITTED_COLUMNS)


def cap_skus_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards admitted when the catalog's cap applies to new SKUs per search page."""
    eligible = materialize(
        _read_eligible_cards(spark, data_dir).select(*ADMITTED_COLUMNS)
    )
    return admission.cap_per_page(eligible, read_table(spark, data_dir, "retailers"))


def cap_skus_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards admitted when the cap applies per run, with the count of rejected SKUs."""
    eligible = _read_eligible_cards(spark, data_dir).select(*ADMITTED_COLUMNS)
    admitted = admission.cap_per_run(eligible, read_table(spark, data_dir, "retailers"))
    return admitted.select(
        *RUN_KEY, "sku", "position", "card_id", "base_price", "refused_skus"
    )


def admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per run by outcome: disallowed brand, unpriced, duplicate, over cap or admitted."""
    return admission.admission_funnel(
        _read_cards(spark, data_dir), read_catalog(spark, data_dir)
    )


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full price record from the first card per run and SKU, without applying a cap."""
    first_cards = admission.get_first_card_per_sku(
        _read_eligible_cards(spark, data_dir)
    )
    return records.build_observations(
        first_cards, read_table(spark, data_dir, "retailers"), ["card_id"]
    )


def failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a failure record for each failed page, with the HTTP code or error as its status."""
    pages = read_table(spark, data_dir, "listing_pages")
    return records.failure_rows(
        pages, read_table(spark, data_dir, "retailers"), ["page_id"]
    )


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's price records for admitted cards and failure records for failed pages."""
    output = records.run_records(
        _read_pages(spark, data_dir), read_catalog(spark, data_dir)
    )
    return output.drop("query_idx")


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OK and total record counts per run, and whether the run would be published."""
    pages = read_table(spark, data_dir, "listing_pages")
    return records.run_health(pages, run_records(spark, data_dir))


def run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry-run listing: each run's OK records by sugar class and price per litre."""
    return dry_run_refresh(spark, data_dir).listing
