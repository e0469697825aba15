"""Compute the sugar spread: the like-for-like premium per litre of full-sugar over zero-sugar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    expr,
    lag,
    lead,
    lower,
    struct,
    trunc,
    when,
)

from shelfspark.functions.money import (
    WIDE_DECIMAL,
    to_cents,
    mean_price_from_cents,
    round_ratio,
)
from shelfspark.functions.text import normalise
from shelfspark.functions.times import utc_day
from shelfspark.functions.wording import size_ml, parse_unit_count
from shelfspark.operators.placement import estimate_num_partitions
from shelfspark.operators.promotions import with_promotion_terms
from shelfspark.operators.relational import scalar_aggregate
from shelfspark.operators.snapshot import (
    comparable_rows,
    filter_unflavoured,
    build_daily_timelines,
    get_latest_per_day,
    get_latest_per_product,
    ok_rows,
    product_date_window,
)
from shelfspark.sources.schemas import FORMAT_KEY

COMPARED_SUGAR_CLASSES = ("full", "zero")
FORMAT_PRICE_COLUMNS = [*FORMAT_KEY, "sugar_class", "unit_price"]
RETAILER_FORMAT_KEY = ["retailer", "currency", "brand", *FORMAT_KEY]
PRODUCT_COUNTS = ["full_products", "zero_products"]
HAS_BOTH_CLASSES = "full_products > 0 AND zero_products > 0"


def get_latest_comparable(
    history: DataFrame, extra_columns: Sequence[str] = (), reduced: bool = False
) -> DataFrame:
    """Return each product's latest comparable row, ignoring any newer non-comparable rows."""
    return get_latest_per_product(
        comparable_rows(history), [*FORMAT_PRICE_COLUMNS, *extra_columns], reduced
    )


def _when_sugar_class(sugar_class: str, value: Column) -> Column:
    return when(expr(f"sugar_class = '{sugar_class}'"), value)


def sugar_class_aggs() -> list[Column]:
    """Return aggregates for each sugar class's product count and sum of unit prices in cents."""
    price = to_cents("unit_price")
    counts = [
        count(_when_sugar_class(sugar_class, price)).alias(f"{sugar_class}_products")
        for sugar_class in COMPARED_SUGAR_CLASSES
    ]
    return counts + [
        F.sum(_when_sugar_class(sugar_class, price)).alias(f"{sugar_class}_cents")
        for sugar_class in COMPARED_SUGAR_CLASSES
    ]


def spread_metrics(suffix: str = "cents") -> dict[str, Column]:
    """Return the published metrics, each rounded once from the exact `sugar_class_aggs` totals."""
    full_total, zero_total = (
        col(f"{sugar_class}_{suffix}").try_cast(WIDE_DECIMAL)
        for sugar_class in COMPARED_SUGAR_CLASSES
    )
    full_count, zero_count = (
        col(name).cast("decimal(18,0)") for name in PRODUCT_COUNTS
    )
    spread_numerator = full_total * zero_count - zero_total * full_count
    return {
        "full_per_litre": round_ratio(full_total, full_count * 100, 2),
        "zero_per_litre": round_ratio(zero_total, zero_count * 100, 2),
        "spread_per_litre": round_ratio(
            spread_numerator, full_count * zero_count * 100, 2
        ),
        "spread_pct": round_ratio(spread_numerator * 100, zero_total * full_count, 1),
    }


def compute_spread_from_totals(
    totals: DataFrame, columns: Sequence[str] = FORMAT_KEY
) -> DataFrame:
    """Select ``columns`` and the spread from `sugar_class_aggs` totals that have both classes."""
    metrics = [metric.alias(name) for name, metric in spread_metrics().items()]
    return totals.where(HAS_BOTH_CLASSES).select(*columns, *metrics)


def compute_spread(products: DataFrame, keys: Sequence[str] = FORMAT_KEY) -> DataFrame:
    """Compute the spread for every product group that has both sugar classes."""
    return compute_spread_from_totals(
        products.groupBy(*keys).agg(*sugar_class_aggs()), keys
    )


def format_sort_order() -> list[Column]:
    """Return the sort order of the published pack formats."""
    return [asc_nulls_last(name) for name in ("pack_count", "pack", "container")]


def sugar_tax_spread(
    history: DataFrame, by: Sequence[str] = (), untaxed: Sequence[str] = ("zero",)
) -> DataFrame:
    """Compute the spread per pack format.

    Aggregates across retailers, brands and currencies unless they are listed in ``by``.
    ``untaxed`` lists the sugar classes to treat as zero-sugar.
    """
    sugar_class = col("sugar_class")
    mapped_class = when(sugar_class.isin(*untaxed), "zero").when(
        sugar_class == "full", "full"
    )
    products = get_latest_comparable(history, by).withColumn(
        "sugar_class", mapped_class
    )
    return compute_spread(products, [*by, *FORMAT_KEY]).orderBy(
        *by, *format_sort_order()
    )


def spread_by_size(history: DataFrame) -> DataFrame:
    """Compute the spread per currency and normalised pack size.

    The published spread treats ``2 L`` and ``2L`` as distinct and has no unit price for ``33 cl``.
    Here size and count are parsed leniently from the title, and the unit price is recomputed.
    """
    keys = ["currency", "size_ml", "container", "unit_count"]
    priced = filter_unflavoured(history).where("base_price > 0 AND title IS NOT NULL")
    total_ml = expr("double(size_ml) * unit_count")
    products = (
        get_latest_per_product(
            priced, ["currency", "container", "sugar_class", "title", "base_price"]
        )
        .withColumn("title", normalise("title"))
        .withColumns(
            {"size_ml": size_ml("title"), "unit_count": parse_unit_count("title")}
        )
        .withColumn("unit_price", round_ratio(to_cents("base_price") * 10, total_ml, 2))
    )
    return compute_spread(products, keys)


def format_class_means(history: DataFrame) -> DataFrame:
    """Return the product count and unrounded mean price per litre by format and sugar class.

    Includes formats that lack either class.
    """
    means = [
        mean_price_from_cents(f"{sugar_class}_cents", f"{sugar_class}_products").alias(
            f"{sugar_class}_per_litre"
        )
        for sugar_class in COMPARED_SUGAR_CLASSES
    ]
    totals = (
        get_latest_comparable(history).groupBy(*FORMAT_KEY).agg(*sugar_class_aggs())
    )
    return totals.select(*FORMAT_KEY, *PRODUCT_COUNTS, *means)


def spread_by_retailer(history: DataFrame) -> DataFrame:
    """Compute the spread per retailer, currency, brand and format.

    ``as_of`` is the date of the group's latest full-sugar price.
    """
    totals = (
        get_latest_comparable(history, ["currency", "brand", "scraped_at"])
        .withColumn("brand", lower("brand"))
        .groupBy(*RETAILER_FORMAT_KEY)
        .agg(
            *sugar_class_aggs(),
            F.max(_when_sugar_class("full", utc_day())).alias("as_of"),
        )
    )
    return compute_spread_from_totals(
        totals, [*RETAILER_FORMAT_KEY, "as_of", *PRODUCT_COUNTS]
    )


def spread_by_day(history: DataFrame) -> DataFrame:
    """Compute the end-of-day spread for every day up to the last date in the history.

    To avoid forward-filling every product, each change emits a negative delta for the old state and
    a positive delta for the new one. Running sums of the deltas give each format's daily totals.
    """
    changes = (
        build_daily_timelines(comparable_rows(history), FORMAT_PRICE_COLUMNS)
        .withColumn("state", struct(*FORMAT_PRICE_COLUMNS))
        .withColumn("old_state", lag("state").over(product_date_window()))
        .where("NOT state <=> old_state")
        .selectExpr("date", "stack(2, 1, state, -1, old_state) AS (sign, entry)")
        .select("date", "sign", "entry.*")
        .where(col("sugar_class").isin(*COMPARED_SUGAR_CLASSES))
    )
    sign = col("sign")
    deltas = {
        f"{sugar_class}_{suffix}": _when_sugar_class(sugar_class, delta)
        for suffix, delta in (
            ("products", sign),
            ("cents", sign * to_cents("unit_price")),
        )
        for sugar_class in COMPARED_SUGAR_CLASSES
    }
    format_window = Window.partitionBy(*FORMAT_KEY).orderBy("date")
    totals = (
        changes.groupBy(*FORMAT_KEY, "date")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(format_window) for name in deltas})
        .withColumn("next_change", lead("date").over(format_window))
    )
    intervals = compute_spread_from_totals(totals, ["date", *FORMAT_KEY, "next_change"])
    max_day_offset = "datediff(coalesce(date_sub(next_change, 1), last_day), date)"
    return (
        intervals.withColumn(
            "last_day", scalar_aggregate(ok_rows(history), utc_day(F.max("scraped_at")))
        )
        .withColumn("age", expr(f"explode(sequence(0, {max_day_offset}))"))
        .withColumn("date", date_add("date", "age"))
        .drop("next_change", "last_day", "age")
    )


def promo_adjusted_spread(history: DataFrame) -> DataFrame:
    """Compute the spread after promotional discounts, alongside the shelf-price spread."""
    products = get_latest_comparable(history, ["base_price", "clubcard_price_text"])
    is_discounted = "coalesce(base_price > 0 AND depth > 0 AND depth < 1, false)"
    price_multiplier = expr("CAST(if(discounted, 1 - depth, 1) AS decimal(5,4))")
    paid_cents = to_cents("unit_price").try_cast("decimal(22,2)") * price_multiplier
    totals = (
        with_promotion_terms(
            products.where(col("sugar_class").isin(*COMPARED_SUGAR_CLASSES))
        )
        .withColumn("discounted", expr(is_discounted))
        .groupBy(*FORMAT_KEY)
        .agg(
            count_if("discounted").alias("discounted_products"),
            *sugar_class_aggs(),
            *(
                F.sum(_when_sugar_class(sugar_class, paid_cents)).alias(
                    f"{sugar_class}_paid"
                )
                for sugar_class in COMPARED_SUGAR_CLASSES
            ),
        )
    )
    paid_means = [
        mean_price_from_cents(
            col(f"{sugar_class}_paid").cast("double"), f"{sugar_class}_products"
        ).alias(f"paid_{sugar_class}_per_litre")
        for sugar_class in COMPARED_SUGAR_CLASSES
    ]
    return totals.where(HAS_BOTH_CLASSES).select(
        *FORMAT_KEY,
        "discounted_products",
        spread_metrics()["spread_pct"].alias("shelf_spread_pct"),
        *paid_means,
        spread_metrics("paid")["spread_pct"].alias("paid_spread_pct"),
    )


def price_matched_packs(history: DataFrame) -> DataFrame:
    """Count days with equal minimum full- and zero-sugar prices per retailer, brand and format."""
    keys = ["retailer", "brand", *FORMAT_KEY]
    rows = comparable_rows(history)
    # Groups have few products per day, so map-side partial aggregation would only waste memory.
    return (
        get_latest_per_day(rows, ["brand", *FORMAT_PRICE_COLUMNS])
        .where(col("sugar_class").isin(*COMPARED_SUGAR_CLASSES))
        .withColumn("brand", lower("brand"))
        .withColumn("month", trunc("date", "month"))
        .repartition(
            estimate_num_partitions(rows.sparkSession, rows.count()), *keys, "month"
        )
        .groupBy(*keys, "month", "date")
        .agg(
            *(
                F.min(_when_sugar_class(sugar_class, col("unit_price"))).alias(
                    f"{sugar_class}_low"
                )
                for sugar_class in COMPARED_SUGAR_CLASSES
            )
        )
        .where("full_low IS NOT NULL AND zero_low IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS paired_days"),
            expr("count_if(full_low = zero_low) AS matched_days"),
            expr("count_if(full_low > zero_low) AS dearer_days"),
            expr("count_if(full_low < zero_low) AS cheaper_days"),
            expr("max(if(full_low = zero_low, date, NULL)) AS last_matched"),
        )
    )
