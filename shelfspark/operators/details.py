"""Extract facts and offers from product detail pages and enrich the price history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    desc,
    expr,
    inline,
    posexplode,
    reverse,
    split,
    struct,
    translate,
    when,
    year,
    zeroifnull,
)

from shelfspark.functions.markup import (
    DEPOSIT_PATTERN,
    SHELF_PRICE_PATTERN,
    UNIT_PRICE_PATTERN,
    extract_offer_links,
    extract_product_fields,
)
from shelfspark.functions.money import to_cents
from shelfspark.functions.text import extract_group, extract_number, collapse_whitespace
from shelfspark.functions.times import utc_day
from shelfspark.operators.promotions import MULTIBUY_PATTERN
from shelfspark.operators.relational import first_per_group, filter_without_pushdown
from shelfspark.operators.snapshot import IS_OK, get_current_snapshot, ok_rows
from shelfspark.operators.timelines import as_of_join
from shelfspark.sources.schemas import OBSERVATION_KEY, PRODUCT_KEY

HAS_HTML = "http_status = 200 AND html IS NOT NULL"

GRAMS_PATTERN = r"(?i)^([0-9]+(?:\.[0-9]+)?) ?g\z"
_DATE = "([0-9]{2}/[0-9]{2}/[0-9]{4})"
VALIDITY_PATTERN = f"(?i)from {_DATE} until {_DATE}"


def _parse_grams(column: str) -> Column:
    return extract_number(translate(column, ",", "."), GRAMS_PATTERN)


def extract_detail_facts(pages: DataFrame) -> DataFrame:
    """Extract title, prices, deposit and sugar content from successfully fetched product pages."""
    deposit = coalesce(
        extract_number("deposit", DEPOSIT_PATTERN, 1),
        extract_number("deposit", DEPOSIT_PATTERN, 2) / 100,
    )
    return (
        pages.where(HAS_HTML)
        .select(
            "detail_id", *OBSERVATION_KEY, inline(array(extract_product_fields("html")))
        )
        .select(
            "detail_id",
            *OBSERVATION_KEY,
            "title",
            extract_number("shelf_price", SHELF_PRICE_PATTERN).alias("shelf_price"),
            extract_number("unit_price", UNIT_PRICE_PATTERN).alias(
                "printed_unit_price"
            ),
            deposit.alias("deposit"),
            _parse_grams("sugar_per_100ml").alias("sugar_g_per_100ml"),
            "serving_ml",
            _parse_grams("sugar_per_serving").alias("sugar_g_per_serving"),
        )
    )


def _parse_offer_date(group: int) -> Column:
    date_parts = split(extract_group("offer_text", VALIDITY_PATTERN, group), "/")
    date = array_join(reverse(date_parts), "-").try_cast("date")
    return when(year(date) > 0, date)


def extract_detail_offers(pages: DataFrame) -> DataFrame:
    """Extract each offer link's terms and dates, and flag whether it was active when scraped."""
    multibuy_pattern = f"(?i){MULTIBUY_PATTERN}"
    links = posexplode(extract_offer_links("html")).alias("offer_no", "offer_text")
    return (
        pages.where(HAS_HTML)
        .select("detail_id", utc_day().alias("shown_on"), links)
        .withColumn("offer_text", collapse_whitespace("offer_text"))
        .withColumns(
            {
                "quantity": extract_number("offer_text", multibuy_pattern, 1, "long"),
                "total_price": extract_number("offer_text", multibuy_pattern, 2),
                "valid_from": _parse_offer_date(1),
                "valid_until": _parse_offer_date(2),
            }
        )
        .withColumn(
            "is_active",
            expr(
                "CASE WHEN valid_from IS NOT NULL AND valid_until IS NOT NULL"
                " THEN shown_on BETWEEN valid_from AND valid_until END"
            ),
        )
        .drop("shown_on")
    )


def attach_detail_facts(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Fill null deposit and sugar values in the history using an as-of join to the detail pages.

    ``detail_id`` identifies the matched page. Timestamp ties are broken by the highest ID.
    """
    fill_columns = ["deposit", "sugar_g_per_serving"]
    pages = first_per_group(facts, OBSERVATION_KEY, [desc("detail_id")])
    pages = pages.select(
        *OBSERVATION_KEY, struct("detail_id", *fill_columns).alias("page")
    )
    return (
        as_of_join(history, pages, PRODUCT_KEY, "scraped_at", "page")
        .withColumn("page", expr(f"if({IS_OK}, page, NULL)"))
        .withColumns({name: coalesce(name, f"page.{name}") for name in fill_columns})
        .select(*history.columns, "page.detail_id")
    )


def compute_checkout_prices(enriched: DataFrame) -> DataFrame:
    """Compute the checkout price (shelf price plus deposit) for each enriched observation."""
    total_price = (to_cents("base_price") + to_cents(zeroifnull("deposit"))) / 100
    fact_columns = ["detail_id", "deposit", "sugar_g_per_serving"]
    return ok_rows(enriched).select(
        *OBSERVATION_KEY,
        "base_price",
        *fact_columns,
        total_price.alias("checkout_price"),
    )


def sugar_class_conflicts(
    history: DataFrame, facts: DataFrame, min_full_grams: float = 5.0
) -> DataFrame:
    """Find products whose sugar class conflicts with the latest sugar content on their pages.

    A drink counts as full-sugar if it has at least ``min_full_grams`` of sugar per 100 ml.
    """
    sugar_facts = filter_without_pushdown(facts, "sugar_g_per_100ml IS NOT NULL")
    latest_facts = first_per_group(
        sugar_facts, PRODUCT_KEY, [desc("scraped_at"), desc("detail_id")]
    )
    return (
        get_current_snapshot(history, ["title", "sugar_class"])
        .join(
            latest_facts.select(*PRODUCT_KEY, "detail_id", "sugar_g_per_100ml"),
            PRODUCT_KEY,
        )
        .where(f"(sugar_class = 'full') != (sugar_g_per_100ml >= {min_full_grams})")
    )
