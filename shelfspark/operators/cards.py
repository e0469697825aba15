"""Extract product cards from search pages and parse their text into attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, inline_outer, lower

from shelfspark.functions import titles
from shelfspark.functions.markup import CardParser, extract_page_cards
from shelfspark.functions.money import round_binary
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules

IS_SUCCESSFUL_FETCH = "(http_status <=> 200 AND fetch_error IS NULL)"
PAGE_COLUMNS = ["page_id", "retailer", "run_id", "query_idx", "page_url", "scraped_at"]


def extract_cards(
    pages: DataFrame, keep_empty_pages: bool = False, parser: CardParser | None = None
) -> DataFrame:
    """Explode successfully fetched pages into one row per product card, keeping the page columns.

    This step adds no shuffle. With ``keep_empty_pages``, a successfully fetched page without cards
    yields one row with null card columns. If the parser raised, ``parse_error`` holds the
    exception's class name.
    """
    parse_result = inline(array(extract_page_cards("html", parser)))
    card_cols = (
        ["parse_error", inline_outer("cards")]
        if keep_empty_pages
        else [inline("cards")]
    )
    return (
        pages.where(IS_SUCCESSFUL_FETCH)
        .select(*PAGE_COLUMNS, parse_result)
        .select(*PAGE_COLUMNS, *card_cols)
    )


def with_price(cards: DataFrame) -> DataFrame:
    """Add ``base_price``, parsed from ``raw_text``."""
    return cards.withColumn("base_price", titles.extract_card_price("raw_text"))


def with_name_and_pack(cards: DataFrame) -> DataFrame:
    """Add ``name`` and ``pack``, parsed from ``raw_text``."""
    named = cards.withColumn("name", titles.extract_card_name("raw_text"))
    return named.withColumn("pack", titles.extract_pack_note("name"))


def with_tags(
    df: DataFrame, name_col: str = "name", rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Add sugar class, variant, container, and flavour and caffeine flags based on ``name_col``."""
    lowercased = df.withColumn("_lowered", lower(name_col))
    return lowercased.withColumns(rules.tags("_lowered")).drop("_lowered")


def with_volume(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``pack_count``, ``unit_litres``, ``total_litres`` and the per-litre ``unit_price``.

    A size or price of 0 means the retailer did not provide one, so values derived from it are null.
    """
    return (
        df.withColumn("_lowered", lower(name_col))
        .withColumn("_size", titles.extract_unit_size("_lowered"))
        .withColumn("pack_count", titles.unit_count("_lowered"))
        .withColumn("unit_litres", titles.to_litres("_size"))
        .withColumn("total_litres", expr("nullif(unit_litres, 0) * pack_count"))
        .withColumn("total_litres", round_binary("total_litres", 4))
        .withColumn(
            "unit_price", expr("try_divide(nullif(base_price, 0), total_litres)")
        )
        .withColumn("unit_price", round_binary("unit_price", 2))
        .drop("_lowered", "_size")
    )
