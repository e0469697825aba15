"""Compare pack sizes of the same drink at the same retailer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower

from shelfspark.functions.money import percent_change
from shelfspark.operators.competition import filter_identified_items
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import get_current_snapshot
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.workspace import materialize

DRINK_KEY = ["brand", "variant", "sugar_class"]


def pack_size_inversions(history: DataFrame) -> DataFrame:
    """Find products that cost more per litre than the cheapest smaller pack of the same drink.

    A running minimum over a drink's distinct sizes finds that pack without pairwise comparisons.
    """
    drink_key = ["retailer", *DRINK_KEY]
    products = materialize(
        get_current_snapshot(history, [*DRINK_KEY, "total_litres", "unit_price"])
        .where("unit_price > 0 AND total_litres > 0 AND brand != 'Unknown'")
        .dropna(subset=DRINK_KEY)
        .withColumn("brand", lower("brand"))
    )
    size_window = Window.partitionBy(*drink_key).orderBy("total_litres")
    smaller_packs_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    cheapest_smaller_packs = (
        products.groupBy(*drink_key, "total_litres")
        .agg(expr("min(struct(unit_price, product_id, total_litres)) AS cheapest"))
        .select(
            *drink_key,
            "total_litres",
            F.min("cheapest").over(smaller_packs_window).alias("rival"),
        )
    )
    return (
        null_safe_join(products, cheapest_smaller_packs, [*drink_key, "total_litres"])
        .where("unit_price > rival.unit_price")
        .selectExpr(
            *PRODUCT_KEY,
            "total_litres",
            "unit_price",
            "rival.product_id AS smaller_product_id",
            "rival.total_litres AS smaller_litres",
            "rival.unit_price AS smaller_unit_price",
        )
        .withColumn("premium_pct", percent_change("smaller_unit_price", "unit_price"))
    )


def multipack_savings(history: DataFrame) -> DataFrame:
    """Compute each multipack's saving per litre over the cheapest matching single can or bottle."""
    unit_key = [*DRINK_KEY, "pack", "container"]
    snapshot = get_current_snapshot(history, [*unit_key, "pack_count", "unit_price"])
    products = materialize(filter_identified_items(snapshot, unit_key))
    single_prices = (
        products.where("pack_count = 1")
        .groupBy("retailer", *unit_key)
        .agg(F.min("unit_price").alias("single_unit_price"))
    )
    return (
        null_safe_join(
            products.where("pack_count > 1"), single_prices, ["retailer", *unit_key]
        )
        .select(*PRODUCT_KEY, "pack_count", "unit_price", "single_unit_price")
        .withColumn("saving_pct", 0 - percent_change("single_unit_price", "unit_price"))
    )
