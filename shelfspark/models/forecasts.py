"""Forecast next week's prices and promotions, and backtest on the last week of history.

A single product's history is too short to train on, so both models pool data across products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lit,
    ln,
)

from shelfspark.functions.times import utc_day, utc_week
from shelfspark.operators.promotions import IS_PROMOTED
from shelfspark.operators.relational import null_safe_join, scalar_aggregate
from shelfspark.operators.snapshot import get_daily_prices, ok_rows, product_date_window
from shelfspark.sources.schemas import PRODUCT_KEY
from shelfspark.sources.workspace import materialize

HORIZON_DAYS = 7
# A price that deviates by more than this factor is treated as a scraping error, not a price change.
ERROR_FACTOR = 3
# Shrink each retailer's drift towards zero with a prior of this many product-days without change.
DRIFT_PRIOR_DAYS = 2_000
PROMO_PATTERN_WEEKS = 6
# Pseudo-count that smooths a pattern's promotion rate towards that of the next shorter pattern.
PROMO_PATTERN_PRIOR_CASES = 10


def forecast_prices(history: DataFrame, holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each current product's forecast and actual shelf prices for the week after the cutoff.

    The cutoff is ``holdout_days`` before the last day with a price. Pass 0 to forecast the coming
    week. The forecast is the last price, or the recent median if that price is an outlier,
    compounded by the retailer's mean daily drift.
    """
    priced = ok_rows(history).where("base_price > 0")
    cutoff = scalar_aggregate(
        priced, date_sub(utc_day(F.max("scraped_at")), holdout_days)
    )
    window = product_date_window()
    is_training_row = f"day_no <= 0 AND abs(growth) < ln({ERROR_FACTOR})"
    horizon = range(1, HORIZON_DAYS + 1)
    actuals = ", ".join(f"max(if(day_no = {day}, base_price, NULL))" for day in horizon)
    products = materialize(
        get_daily_prices(history)
        .withColumns(
            {
                "cutoff": cutoff,
                "growth": ln(col("base_price") / F.lag("base_price").over(window)),
                "gap": datediff("date", F.lag("date").over(window)),
            }
        )
        .withColumn("day_no", datediff("date", "cutoff"))
        .groupBy(*PRODUCT_KEY, "cutoff")
        .agg(
            expr(
                "max_by(base_price, if(day_no BETWEEN -6 AND 0, day_no, NULL)) AS last_price"
            ),
            expr(
                "median(if(day_no BETWEEN -13 AND 0, base_price, NULL)) AS usual_price"
            ),
            expr(
                f"sum(if({is_training_row}, CAST(growth AS decimal(12,10)), 0)) AS growth"
            ),
            expr(f"sum(if({is_training_row}, gap, 0)) AS days"),
            expr(f"array({actuals}) AS actuals"),
        )
    )
    drifts = products.groupBy("retailer").agg(
        expr(f"double(sum(growth)) / (sum(days) + {DRIFT_PRIOR_DAYS}) AS drift")
    )
    baseline = f"if(abs(ln(last_price / usual_price)) > ln({ERROR_FACTOR}), usual_price, last_price)"
    return (
        null_safe_join(products.where("last_price IS NOT NULL"), drifts, ["retailer"])
        .selectExpr("*", "posexplode(actuals) AS (place, actual_price)")
        .selectExpr(
            *PRODUCT_KEY,
            "date_add(cutoff, place + 1) AS date",
            "last_price",
            "actual_price",
            f"{baseline} * exp(drift * (place + 1)) AS forecast_price",
        )
    )


def forecast_promotions(history: DataFrame, holdout_weeks: int = 1) -> DataFrame:
    """Forecast each product's probability of promotion next week from its recent weekly pattern.

    The forecast origin is ``holdout_weeks`` before the last week of history, and only outcomes
    known by then are used. Pass 0 to forecast the coming week. The probability is the rate at which
    the same pattern preceded a promotion across all products, backing off to shorter patterns
    where data is sparse.
    """
    observations = ok_rows(history)
    origin = scalar_aggregate(
        observations, date_sub(utc_week(F.max("scraped_at")), 7 * holdout_weeks)
    )
    offsets = {f"weeks_ago_{lag}": -7 * lag for lag in range(PROMO_PATTERN_WEEKS)}
    pattern_cols = list(offsets)
    promo_flags = {
        name: F.max("promoted").over(product_date_window().rangeBetween(offset, offset))
        for name, offset in (offsets | {"is_promoted": 7}).items()
    }
    product_weeks = materialize(
        observations.groupBy(*PRODUCT_KEY, utc_week().alias("date"))
        .agg(expr(f"count_if({IS_PROMOTED}) > 0 AS promoted"))
        .withColumns(promo_flags | {"origin": origin})
    )
    rates = (
        product_weeks.withColumn(
            "outcome", expr("if(date < origin, is_promoted, NULL)")
        )
        .groupBy(*pattern_cols)
        .agg(count("outcome").alias("cases"), count_if("outcome").alias("hits"))
        .withColumn("probability", lit(0.5))
    )
    for length in range(1, PROMO_PATTERN_WEEKS + 1):
        prefix_window = Window.partitionBy(*pattern_cols[:length])
        hits = (
            F.sum("hits").over(prefix_window)
            + col("probability") * PROMO_PATTERN_PRIOR_CASES
        )
        cases = F.sum("cases").over(prefix_window) + PROMO_PATTERN_PRIOR_CASES
        rates = rates.withColumn("probability", hits / cases)
    # Safe to broadcast: a week is promoted, not promoted or unobserved, so the rates table has at
    # most 3^PROMO_PATTERN_WEEKS rows.
    return null_safe_join(
        product_weeks.where("date = origin"), broadcast(rates), pattern_cols
    ).selectExpr(*PRODUCT_KEY, "promoted AS was_promoted", "is_promoted", "probability")
