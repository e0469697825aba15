"""Expand and validate the manually maintained catalog of retailers, search terms and brands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from shelfspark.functions.text import normalise, strip


def search_targets(search_terms: DataFrame, retailers: DataFrame) -> DataFrame:
    """Build the search page URL for every search term whose retailer is in the catalog.

    Only spaces in a term are URL-encoded. The template is split on its query placeholders first, so
    substituted text is never mistaken for another placeholder.
    """
    url_parts = "transform(split(search_url, '[{]query[}]'), piece -> replace(piece, '{rsid}', rsid))"
    return search_terms.join(retailers, "retailer").selectExpr(
        "retailer",
        "query_idx",
        "query",
        f"array_join({url_parts}, replace(query, ' ', '%20')) AS page_url",
    )


def validate_catalog(
    retailers: DataFrame, search_terms: DataFrame, allowed_brands: DataFrame
) -> DataFrame:
    """Return one row per retailer and failed check, with the number of invalid entries."""
    term_counts = search_terms.groupBy("retailer").agg(
        count("*").alias("terms"), count_distinct(normalise("query")).alias("wordings")
    )
    brand_counts = allowed_brands.groupBy("retailer").agg(
        count("*").alias("brands"),
        count_if(strip("brand") != col("brand")).alias("padded"),
    )
    checks = {
        "no_query_slot": "NOT contains(search_url, '{query}')",
        "no_terms": "search_url IS NOT NULL AND terms = 0",
        "unknown_retailer": "if(search_url IS NULL, terms + brands, 0)",
        "repeated_term": "terms - wordings",
        "untrimmed_brand": "padded",
    }
    return (
        retailers.select("retailer", "search_url")
        .join(term_counts, "retailer", "full")
        .join(brand_counts, "retailer", "full")
        .fillna(0)
        .selectExpr(
            "retailer", *(f"bigint({expr}) AS {name}" for name, expr in checks.items())
        )
        .unpivot("retailer", list(checks), "problem", "entries")
        .where("entries > 0")
    )
