"""Select which of a run's cards become records: brand and price filters, deduplication and cap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfspark.operators.cards import with_price
from shelfspark.operators.page_cap import ARCHIVE_ORDER, CardOrder, apply_page_cap
from shelfspark.operators.relational import (
    first_per_group,
    null_safe_join,
    filter_without_pushdown,
    with_row_number,
)
from shelfspark.sources.schemas import RUN_KEY
from shelfspark.sources.tables import Catalog
from shelfspark.sources.workspace import materialize

# SKU cap for retailers missing from the catalog.
DEFAULT_SKU_CAP = 60


def with_brand_allowed(cards: DataFrame, allowed_brands: DataFrame) -> DataFrame:
    """Add ``brand_allowed``: the retailer's allowlist is empty or has the brand, ignoring case."""
    allowlist = allowed_brands.selectExpr(
        "retailer", "lower(brand) AS _brand", "true AS _listed"
    )
    retailers_with_allowlist = allowed_brands.selectExpr(
        "retailer", "true AS _selective"
    )
    keyed = cards.withColumn("_brand", expr("lower(coalesce(brand, ''))"))
    joined = null_safe_join(keyed, allowlist.distinct(), ["retailer", "_brand"], "left")
    return (
        null_safe_join(
            joined, retailers_with_allowlist.distinct(), ["retailer"], "left"
        )
        .withColumn("brand_allowed", expr("_listed IS NOT NULL OR _selective IS NULL"))
        .drop("_brand", "_listed", "_selective")
    )


def filter_brands(cards: DataFrame, allowed_brands: DataFrame) -> DataFrame:
    """Keep cards whose brand is allowed for their retailer."""
    return (
        with_brand_allowed(cards, allowed_brands)
        .where("brand_allowed")
        .drop("brand_allowed")
    )


def drop_unpriced(cards: DataFrame) -> DataFrame:
    """Add ``base_price`` and drop cards without one. Cards priced at 0.00 are kept."""
    return filter_without_pushdown(with_price(cards), "base_price IS NOT NULL")


def filter_eligible_cards(cards: DataFrame, allowed_brands: DataFrame) -> DataFrame:
    """Keep priced cards of allowed brands. Only these count as an occurrence of their SKU."""
    return drop_unpriced(filter_brands(cards, allowed_brands))


def get_first_card_per_sku(
    eligible: DataFrame, order: CardOrder = ARCHIVE_ORDER
) -> DataFrame:
    """Deduplicate cards by run and SKU, keeping the first. No cap is applied."""
    return first_per_group(eligible, [*RUN_KEY, "sku"], order.columns)


def _with_cap(cards: DataFrame, retailers: DataFrame) -> DataFrame:
    caps = retailers.selectExpr("retailer", "max_skus_per_run AS cap")
    cap = expr(f"greatest(coalesce(cap, {DEFAULT_SKU_CAP}), 0)")
    return cards.join(caps, "retailer", "left").withColumn("cap", cap)


def cap_per_page(
    eligible: DataFrame, retailers: DataFrame, order: CardOrder = ARCHIVE_ORDER
) -> DataFrame:
    """Return the cards admitted after limiting each page's new SKUs to the retailer's cap.

    The input is scanned several times, so materialise it first if it is expensive to compute.
    """
    return apply_page_cap(_with_cap(eligible, retailers), order).drop("cap")


def cap_per_run(
    eligible: DataFrame, retailers: DataFrame, order: CardOrder = ARCHIVE_ORDER
) -> DataFrame:
    """Keep each run's first SKUs up to the retailer's cap. Add ``position`` and ``refused_skus``."""
    ranked = with_row_number(
        get_first_card_per_sku(eligible, order), RUN_KEY, order.columns
    )
    return (
        _with_cap(ranked, retailers)
        .where("position <= cap")
        .withColumn("refused_skus", expr("greatest(group_rows - cap, 0)"))
        .drop("cap", "group_rows")
    )


def admission_funnel(
    cards: DataFrame, catalog: Catalog, order: CardOrder = ARCHIVE_ORDER
) -> DataFrame:
    """Count the cards rejected by each rule and the cards admitted, per run."""
    annotated = with_price(with_brand_allowed(cards, catalog.allowed_brands))
    run_counts = annotated.groupBy(*RUN_KEY).agg(
        expr("count(*) AS cards"),
        expr("count_if(NOT brand_allowed) AS wrong_brand"),
        expr("count_if(brand_allowed AND base_price IS NULL) AS unpriced"),
        expr(
            "count(DISTINCT if(brand_allowed AND base_price IS NOT NULL, sku, NULL)) AS skus"
        ),
    )
    eligible = filter_eligible_cards(cards, catalog.allowed_brands).select(
        *RUN_KEY, "sku", *order.columns
    )
    admitted = cap_per_page(materialize(eligible), catalog.retailers, order)
    admitted = admitted.groupBy(*RUN_KEY).agg(expr("count(*) AS admitted"))
    return (
        run_counts.join(admitted, RUN_KEY, "left")
        .fillna(0, ["admitted"])
        .selectExpr(
            *RUN_KEY,
            "cards",
            "wrong_brand",
            "unpriced",
            "cards - wrong_brand - unpriced - skus AS repeated_sku",
            "skus - admitted AS lost_to_cap",
            "admitted",
        )
    )
