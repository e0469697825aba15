"""Market-wide rollups: assortment changes, subtotals, and approximate counts and quantiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from shelfspark.functions.money import to_cents, mean_price_from_cents
from shelfspark.functions.text import normalise
from shelfspark.functions.times import utc_day, utc_week
from shelfspark.operators.placement import aggregate_within_keys
from shelfspark.operators.promotions import IS_PROMOTED
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import ok_rows
from shelfspark.sources.schemas import PRODUCT_KEY

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def assortment_changes(history: DataFrame) -> DataFrame:
    """Count newly listed, relisted and delisted products per retailer and week.

    Each week is compared with the retailer's previous week with data, so outages are not reported
    as delistings.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("week")
    retailer_window = Window.partitionBy("retailer").orderBy("week")
    return (
        ok_rows(history)
        .select(*PRODUCT_KEY, utc_week().alias("week"))
        .distinct()
        .withColumn("last_seen", lag("week").over(product_window))
        .groupBy("retailer", "week", "last_seen")
        .agg(count("*").alias("size"))
        .groupBy("retailer", "week")
        .agg(
            expr("sum(size) AS products"),
            expr("sum(if(last_seen IS NULL, size, 0)) AS listed"),
            expr("max(struct(last_seen, size)) AS recent"),
        )
        .withColumn("previous", lag(struct("week", "products")).over(retailer_window))
        .withColumn(
            "stayed", expr("if(recent.last_seen = previous.week, recent.size, 0)")
        )
        .selectExpr(
            "retailer",
            "week",
            "products",
            "listed",
            "products - listed - stayed AS returned",
            "coalesce(previous.products, 0) - stayed AS dropped",
        )
    )


def price_cube(history: DataFrame) -> DataFrame:
    """Build a cube of price, assortment and promotion metrics per currency, with all subtotals.

    ``level`` is a bitmask of rolled-up dimensions: 4 for week, 2 for retailer, 1 for sugar class.
    Each product is flagged once per week, once per class and once overall. Distinct counts are then
    sums of flags, so only the pre-aggregated cells are expanded across the eight grouping sets.
    """
    dimensions = ["week", "retailer", "sugar_class"]
    grouping_sets = [
        ["currency", *(dim for bit, dim in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    product_weeks = aggregate_within_keys(
        ok_rows(history).withColumns(
            {"week": utc_week(), "promoted": expr(IS_PROMOTED)}
        ),
        PRODUCT_KEY,
        ["currency", "week", "sugar_class"],
        count("*").alias("observations"),
        count_if("promoted").alias("promoted_rows"),
        F.sum(to_cents("unit_price")).alias("unit_cents"),
        count("unit_price").alias("unit_prices"),
        F.min("unit_price").alias("low"),
        F.max("unit_price").alias("high"),
    )

    def flag_first_row(*group_cols: str) -> Column:
        window = Window.partitionBy(*PRODUCT_KEY, "currency", *group_cols).orderBy(
            "week", "sugar_class"
        )
        return (row_number().over(window) == 1).cast("int")

    distinct_flags = {
        "in_cell": lit(1),
        "in_week": flag_first_row("week"),
        "in_class": flag_first_row("sugar_class"),
        "in_all": flag_first_row(),
    }
    additive_cols = [
        "observations",
        "promoted_rows",
        "unit_cents",
        "unit_prices",
        *distinct_flags,
    ]
    sums = [F.sum(name).alias(name) for name in additive_cols]
    cells = (
        product_weeks.withColumns(distinct_flags)
        .groupBy("currency", *dimensions)
        .agg(*sums, F.min("low").alias("low"), F.max("high").alias("high"))
    )
    by_week, by_class = (grouping(dim) == 0 for dim in ("week", "sugar_class"))
    product_count = (
        when(by_week & by_class, F.sum("in_cell"))
        .when(by_week, F.sum("in_week"))
        .when(by_class, F.sum("in_class"))
        .otherwise(F.sum("in_all"))
    )
    metrics = {
        "observations": F.sum("observations"),
        "products": product_count,
        "promoted_rows": F.sum("promoted_rows"),
        "mean_unit_price": mean_price_from_cents(
            F.sum("unit_cents"), F.sum("unit_prices")
        ),
        "min_unit_price": F.min("low"),
        "max_unit_price": F.max("high"),
    }
    return (
        cells.groupingSets(grouping_sets, "currency", *dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("currency", "level", *dimensions, *metrics)
    )


def approx_product_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct products per market, for each day and over the trailing 28 days.

    One HyperLogLog sketch is built per day. The trailing count uses the union of these sketches.
    """
    window_28d = (
        Window.partitionBy("market").orderBy(unix_date("date")).rangeBetween(-27, 0)
    )
    return (
        ok_rows(history)
        .groupBy("market", utc_day().alias("date"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg(xxhash64(*PRODUCT_KEY), SKETCH_BITS).alias("sketch"),
        )
        .withColumns(
            {
                "products_day": hll_sketch_estimate("sketch"),
                "products_28d": hll_sketch_estimate(
                    hll_union_agg("sketch").over(window_28d)
                ),
            }
        )
        .drop("sketch")
    )


def approx_price_quantiles(history: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 price per litre by week, currency, sugar class and container."""
    keys = ["week", "currency", "sugar_class", "container"]
    quantiles = percentile_approx("unit_price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        ok_rows(history)
        .where("unit_price IS NOT NULL")
        .withColumn("week", utc_week())
        .groupBy(*keys)
        .agg(count("*").alias("observations"), quantiles.alias("corridor"))
        .selectExpr(
            *keys,
            "observations",
            "corridor[0] AS p10",
            "corridor[1] AS p50",
            "corridor[2] AS p90",
        )
    )


def frequent_promotions(history: DataFrame, min_pct: float = 1) -> DataFrame:
    """Return offer texts found in at least ``min_pct`` percent of a market's promoted observations.

    Offer texts have low cardinality, so exact counts with partial aggregation before the shuffle
    cost no more than a sketch would. Each distinct text is normalised once.
    """
    offer_counts = (
        ok_rows(history)
        .where(IS_PROMOTED)
        .groupBy("market", "clubcard_price_text")
        .count()
        .groupBy("market", normalise("clubcard_price_text").alias("offer"))
        .agg(F.sum("count").alias("texts"))
        .selectExpr("market", "offer", "if(offer = '', NULL, texts) AS estimated_rows")
    )
    market_totals = offer_counts.groupBy("market").agg(
        F.sum("estimated_rows").alias("promoted_rows")
    )
    is_frequent = f"estimated_rows * 100 >= promoted_rows * {min_pct}"
    return null_safe_join(offer_counts, market_totals, ["market"]).where(is_frequent)
