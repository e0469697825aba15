"""Build price records from accepted product cards and failed pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfspark.functions.markup import CardParser
from shelfspark.functions.titles import DEFAULT_RULES, TitleRules
from shelfspark.operators.admission import cap_per_page, with_brand_allowed
from shelfspark.operators.cards import (
    IS_SUCCESSFUL_FETCH,
    extract_cards,
    with_name_and_pack,
    with_price,
    with_tags,
    with_volume,
)
from shelfspark.operators.page_cap import LANDED_ORDER
from shelfspark.operators.relational import filter_without_pushdown, with_row_number
from shelfspark.operators.snapshot import IS_OK, ok_rows
from shelfspark.sources.schemas import HISTORY_SCHEMA, RUN_KEY
from shelfspark.sources.tables import Catalog
from shelfspark.sources.workspace import materialize

PARSE_ERROR = "PARSE_ERROR:"
# Spark SQL expressions for record columns not copied from a card or page column of the same name.
OBSERVATION_VALUES = {
    "product_id": "sku",
    "brand": "coalesce(nullif(brand, ''), 'Unknown')",
    "pack": "coalesce(nullif(pack, ''), 'Unknown')",
    "title": "name",
    "unit_price_basis": "'litre'",
    "clubcard_price_text": "promo",
    "source_url": "coalesce(nullif(url, ''), page_url)",
    "status": "'OK'",
}
FAILURE_VALUES = {
    "product_id": "'query:' || query",
    "brand": "'-'",
    "variant": "'-'",
    "sugar_class": "'-'",
    "pack": "'-'",
    "container": "'-'",
    "source_url": "page_url",
    "status": f"coalesce('{PARSE_ERROR}' || fetch_error, 'HTTP_' || http_status,"
    f" '{PARSE_ERROR}Unknown')",
    "pack_count": "1",
    "is_flavoured": "false",
}


def attach_retailer(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Add the retailer's ``market`` and ``currency``, null for retailers not in the catalog."""
    return df.join(
        retailers.select("retailer", "market", "currency"), "retailer", "left"
    )


def _to_history_schema(
    df: DataFrame, overrides: dict[str, str], extra_cols: Sequence[str]
) -> DataFrame:
    column_exprs = {name: name for name in df.columns} | overrides
    return df.selectExpr(
        *extra_cols,
        *(
            f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in HISTORY_SCHEMA
        ),
    )


def build_observations(
    cards: DataFrame,
    retailers: DataFrame,
    extra_cols: Sequence[str] = (),
    rules: TitleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one OK record per priced card, with ``extra_cols`` followed by the history columns."""
    enriched = with_volume(with_tags(with_name_and_pack(cards), rules=rules))
    return _to_history_schema(
        attach_retailer(enriched, retailers), OBSERVATION_VALUES, extra_cols
    )


def failure_rows(
    pages: DataFrame, retailers: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one placeholder record per failed page, with the failure reason in ``status``."""
    failed_pages = attach_retailer(pages.where(f"NOT {IS_SUCCESSFUL_FETCH}"), retailers)
    return _to_history_schema(failed_pages, FAILURE_VALUES, extra_cols)


def run_records(
    pages: DataFrame,
    catalog: Catalog,
    rules: TitleRules = DEFAULT_RULES,
    parser: CardParser | None = None,
) -> DataFrame:
    """Build the records for all runs: one per accepted card and one per failed page.

    A parser exception fails only that page, and none of its SKUs count as seen. Records keep their
    ``query_idx``, ``page_id`` and ``card_pos`` (-1 for failure records).
    """
    cards = extract_cards(pages, keep_empty_pages=True, parser=parser)
    candidates = with_price(with_brand_allowed(cards, catalog.allowed_brands))
    is_valid_or_error = (
        "brand_allowed AND base_price IS NOT NULL OR parse_error IS NOT NULL"
    )
    parsed = materialize(filter_without_pushdown(candidates, is_valid_or_error))
    accepted = cap_per_page(
        parsed.where("parse_error IS NULL"), catalog.retailers, LANDED_ORDER
    )
    observations = build_observations(
        accepted, catalog.retailers, LANDED_ORDER.columns, rules
    )
    parse_errors = parsed.selectExpr("page_id", "parse_error AS fetch_error").dropna()
    pages_with_errors = pages.unionByName(
        pages.drop("fetch_error").join(parse_errors, "page_id")
    )
    failures = failure_rows(pages_with_errors, catalog.retailers, LANDED_ORDER.page)
    return observations.unionByName(failures.withColumn("card_pos", lit(-1)))


def run_health(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Count OK and total records per run with pages. Runs with any OK record are ``published``."""
    runs = pages.select(*RUN_KEY).distinct()
    return (
        records.select(*RUN_KEY, "status")
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(expr(f"count_if({IS_OK}) AS ok_rows"), expr("count(status) AS total_rows"))
        .withColumn("published", expr("ok_rows > 0"))
    )


def run_listing(records: DataFrame) -> DataFrame:
    """Return each run's OK records, numbered in order of sugar class and then price per litre."""
    output_cols = [
        "product_id",
        "sugar_class",
        "variant",
        "pack_count",
        "pack",
        "base_price",
        "unit_price",
        "is_flavoured",
        "clubcard_price_text",
    ]
    ok_records = ok_rows(records).select(*RUN_KEY, *LANDED_ORDER.columns, *output_cols)
    order_by = ["sugar_class", expr("coalesce(unit_price, 0)"), *LANDED_ORDER.columns]
    return with_row_number(ok_records, RUN_KEY, order_by).select(
        *RUN_KEY, "position", *output_cols
    )
