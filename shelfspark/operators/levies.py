"""Measure how the levy on full-sugar drinks affects prices."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, expr, lag, lead, median, try_divide

from shelfspark.functions.money import to_cents
from shelfspark.functions.times import utc_day
from shelfspark.operators.snapshot import filter_unflavoured
from shelfspark.operators.spread import (
    HAS_BOTH_CLASSES,
    PRODUCT_COUNTS,
    RETAILER_FORMAT_KEY,
    COMPARED_SUGAR_CLASSES,
    spread_by_retailer,
)
from shelfspark.sources.schemas import PRODUCT_KEY


def _market_window() -> WindowSpec:
    return Window.partitionBy("market").orderBy("valid_from")


def levy_pass_through(
    history: DataFrame, retailers: DataFrame, levy_rates: DataFrame
) -> DataFrame:
    """Return each retailer's like-for-like spread as a share of the levy in effect at the time."""
    rate_periods = levy_rates.withColumn(
        "valid_to", lead("valid_from").over(_market_window())
    ).withColumnRenamed("market", "levy_market")
    join_condition = "market = levy_market AND valid_from <= as_of AND coalesce(as_of < valid_to, true)"
    return (
        spread_by_retailer(history)
        .join(retailers.select("retailer", "market"), "retailer", "left")
        .join(rate_periods, expr(join_condition), "left")
        .select(
            *RETAILER_FORMAT_KEY,
            "market",
            "as_of",
            "spread_per_litre",
            "rate_per_litre",
        )
        .withColumn("pass_through", try_divide("spread_per_litre", "rate_per_litre"))
    )


def levy_change_effect(
    history: DataFrame, levy_rates: DataFrame, days: int = 14
) -> DataFrame:
    """Estimate each levy change's effect on full-sugar prices using difference-in-differences.

    A product's price change is its median price per litre in the ``days`` starting at the levy
    change, minus its median in the ``days`` before. The effect is the median price change of
    full-sugar products minus that of the zero-sugar control group.
    """
    change_key = ["market", "valid_from", "rate_change"]
    rate = col("rate_per_litre").cast("decimal(30,15)")
    # Explode the dates around each change to turn the range join into an equi-join.
    change_days = (
        levy_rates.withColumn(
            "rate_change", rate - lag(rate, 1, 0).over(_market_window())
        )
        .where("rate_change != 0")
        .selectExpr(*change_key, f"explode(sequence({-days}, {days - 1})) AS day_no")
        .selectExpr(
            *change_key,
            "date_add(valid_from, day_no) AS date",
            "day_no >= 0 AS is_after",
        )
    )
    # Spark's median keeps a count per distinct price, so duplicates do not grow its buffer.
    delta_expr = "median(if(is_after, price, NULL)) - median(if(is_after, NULL, price))"
    price_deltas = (
        filter_unflavoured(history)
        .where(f"unit_price > 0 AND sugar_class IN {COMPARED_SUGAR_CLASSES}")
        .withColumns({"date": utc_day(), "price": to_cents("unit_price")})
        .join(change_days, ["market", "date"])
        .groupBy(*change_key, *PRODUCT_KEY, "sugar_class")
        .agg(expr(f"{delta_expr} AS move"))
    )
    deltas_by_class = {
        name: expr(f"if(sugar_class = '{name}', move, NULL)")
        for name in COMPARED_SUGAR_CLASSES
    }
    return (
        price_deltas.groupBy(*change_key)
        .agg(
            *(
                count(delta).alias(f"{name}_products")
                for name, delta in deltas_by_class.items()
            ),
            *(
                median(delta).alias(f"{name}_cents")
                for name, delta in deltas_by_class.items()
            ),
        )
        .where(HAS_BOTH_CLASSES)
        .selectExpr(
            "market",
            "valid_from",
            "double(rate_change) AS rate_change",
            *PRODUCT_COUNTS,
            "full_cents / 100 AS full_move",
            "zero_cents / 100 AS zero_move",
            "(full_cents - zero_cents) / 100 AS effect",
        )
        .withColumn("pass_through", expr("effect / rate_change + 0"))
    )
