"""Resolve product identity across retailers, title changes and new SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, to_json

from shelfspark.functions.text import title_key
from shelfspark.operators.components import connected_components
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.workspace import materialize


def product_identity_groups(history: DataFrame) -> DataFrame:
    """Assign each product to a group, identified by its lowest key, with size and retailer count.

    Products are linked if they ever shared a title key, or a product URL at the same retailer.
    URLs containing ``?`` are search pages and are ignored. Products that share a match key connect
    to one representative node instead of pairwise, so the edge count is linear in products.
    """
    observations = materialize(
        ok_rows(history)
        .withColumn("link", expr("if(contains(source_url, '?'), NULL, source_url)"))
        .select(*PRODUCT_KEY, "title", "link")
        .distinct()
        .withColumn("node", to_json(array(*PRODUCT_KEY)))
    )
    match_keys = (
        observations.withColumn("title", title_key("title"))
        .selectExpr(
            "node", "stack(2, string(NULL), title, retailer, link) AS (scope, trait)"
        )
        .where("trait != ''")
    )
    representatives = match_keys.groupBy("scope", "trait").agg(
        F.min("node").alias("other")
    )
    components = connected_components(
        null_safe_join(match_keys, representatives, ["scope", "trait"])
    )
    members = materialize(
        observations.select(*PRODUCT_KEY, "node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(*PRODUCT_KEY, "coalesce(component, node) AS component")
    )
    groups = (
        members.groupBy("component", "retailer")
        .agg(expr("min(product_id) AS product_id"), expr("count(*) AS products"))
        .groupBy("component")
        .agg(
            expr("min(retailer) AS group_retailer"),
            expr("min_by(product_id, retailer) AS group_product_id"),
            expr("sum(products) AS group_size"),
            expr("count(*) AS group_retailers"),
        )
    )
    return null_safe_join(members, groups, ["component"]).drop("component")
