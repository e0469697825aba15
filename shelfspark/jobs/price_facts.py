"""Export prices and their provenance for external use, excluding retailer-authored text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lower,
    min_by,
    regexp_extract,
    when,
)

from shelfspark.functions.text import extract_group
from shelfspark.operators.catalog import search_targets
from shelfspark.operators.promotions import IS_PROMOTED, with_promotion_terms
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    HISTORY_SCHEMA,
    STRING,
    select_fields,
    extend_schema,
)
from shelfspark.sources.tables import conform_to_schema, read_parquet

ORIGIN_PATTERN = r"^((?i:https?)://([^/?#]*))"
PRICE_FACTS = extend_schema(
    select_fields(
        HISTORY_SCHEMA,
        *"scraped_at retailer run_id market currency product_id brand variant sugar_class".split(),
        *"pack container pack_count total_litres is_flavoured base_price unit_price".split(),
    ),
    is_promoted=BOOLEAN,
    promo_price=DOUBLE,
    source_url=STRING,
    source_domain=STRING,
    search_query=STRING,
)


def build_price_facts(
    history: DataFrame, retailers: DataFrame, search_terms: DataFrame
) -> DataFrame:
    """Return every observation with provenance added and title and promotion text removed.

    Root-relative URLs are resolved against the origin of the retailer's search URL. Rows sourced
    from a search page are tagged with that page's search query.
    """
    origins = retailers.select(
        "retailer", extract_group("search_url", ORIGIN_PATTERN).alias("origin")
    )
    search_queries = (
        search_targets(search_terms, retailers)
        .groupBy("retailer", col("page_url").alias("source_url"))
        .agg(min_by("query", "query_idx").alias("search_query"))
    )
    url = col("source_url")
    is_relative = url.startswith("/") & ~url.startswith("//")
    domain = lower(regexp_extract(url, ORIGIN_PATTERN, 2))
    enriched = (
        with_promotion_terms(ok_rows(history))
        .join(origins, "retailer", "left")
        .withColumn(
            "source_url", coalesce(when(is_relative, concat("origin", url)), url)
        )
        .withColumns(
            {
                "is_promoted": expr(f"({IS_PROMOTED}) IS TRUE"),
                "promo_price": expr("if(base_price > 0, promo_price, NULL)"),
                "source_domain": when(url.rlike(ORIGIN_PATTERN), domain),
            }
        )
    )
    return conform_to_schema(
        null_safe_join(enriched, search_queries, ["retailer", "source_url"], "left"),
        PRICE_FACTS,
    )


def export_price_facts(
    history: DataFrame, retailers: DataFrame, search_terms: DataFrame, path: str
) -> None:
    """Write the output of `build_price_facts` as Parquet. ``path`` must not already exist."""
    build_price_facts(history, retailers, search_terms).write.parquet(path)


def read_price_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported dataset using the ``PRICE_FACTS`` schema."""
    return read_parquet(spark, [path], PRICE_FACTS)
