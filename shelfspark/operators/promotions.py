"""Analyse promotions: discount depth, frequency and pre-promotion prices."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    regexp_extract,
    rlike,
    struct,
    when,
)

from shelfspark.functions.money import to_cents, percent_change, round_ratio
from shelfspark.functions.text import extract_number, normalise
from shelfspark.functions.times import utc_day
from shelfspark.operators.placement import aggregate_within_keys
from shelfspark.operators.relational import filter_without_pushdown
from shelfspark.operators.snapshot import (
    closing_price_agg,
    ok_rows,
    product_date_window,
)
from shelfspark.sources.schemas import PRODUCT_KEY

IS_PROMOTED = "clubcard_price_text != ''"
AMOUNT_PATTERN = r"[€£]([0-9]+(?:\.[0-9]+)?)"
MULTIBUY_PATTERN = rf"(?<![0-9])([0-9]++) for {AMOUNT_PATTERN}"
# A unit count must be a standalone integer, not part of a word, amount, percentage or decimal.
_UNITS = r"(?<![0-9\p{L}€£%])(?<![0-9][.,])([0-9]{1,9})(?![0-9\p{L}€£%]|[.,][0-9])"
BUY_GET_PATTERN = f"buy {_UNITS} get {_UNITS} free"
N_FOR_M_PATTERN = f"{_UNITS} for {_UNITS}"


class PromoRule(NamedTuple):
    """A promotion type, its regex, and the price per pack in cents as an exact fraction.

    The numerator and denominator are Spark SQL expressions over whole numbers: ``_shelf`` (shelf
    price in cents), ``_count`` (the offer's quantity or percentage), and ``_digits`` and ``_scale``
    (the offer's monetary amount is ``_digits / _scale``).
    """

    kind: str
    pattern: str
    numerator: str
    denominator: str


# In priority order: the first rule that matches anywhere in the text is applied.
PROMO_RULES = (
    PromoRule("multibuy", MULTIBUY_PATTERN, "100 * _digits", "_scale * _count"),
    PromoRule("percent", "save [0-9]+%", "_shelf * (100 - _count)", "100"),
    PromoRule(
        "amount", f"save {AMOUNT_PATTERN}", "_shelf * _scale - 100 * _digits", "_scale"
    ),
    PromoRule("fixed", f"only {AMOUNT_PATTERN}", "100 * _digits", "_scale"),
    PromoRule("half", "half price", "_shelf", "2"),
)


def _case_by_kind(field: str) -> Column:
    cases = " ".join(
        f"WHEN '{rule.kind}' THEN {getattr(rule, field)}" for rule in PROMO_RULES
    )
    return expr(f"CASE kind {cases} END")


def with_promotion_terms(df: DataFrame) -> DataFrame:
    """Add the promotion ``kind``, the ``promo_price`` per pack and the discount ``depth``.

    Price and depth are rounded to four decimals, and are null if the text yields no price.
    """
    rule_matches = [
        when(
            rlike("_text", lit(rule.pattern)),
            struct(
                lit(rule.kind).alias("kind"),
                regexp_extract("_text", rule.pattern, 0).alias("words"),
            ),
        )
        for rule in PROMO_RULES
    ]
    return (
        df.withColumn("_text", normalise("clubcard_price_text"))
        .withColumn("_offer", coalesce(*rule_matches))
        .select(
            *df.columns,
            expr("coalesce(_offer.kind, 'other') AS kind"),
            to_cents("base_price").alias("_shelf"),
            extract_number("_offer.words", "([0-9]+)").alias("_count"),
            regexp_extract("_offer.words", AMOUNT_PATTERN, 1).alias("_amount"),
        )
        .selectExpr(
            "*",
            "try_cast(replace(_amount, '.') AS double) AS _digits",
            "pow(10, length(split_part(_amount, '.', 2))) AS _scale",
        )
        .withColumns(
            {"_paid": _case_by_kind("numerator"), "_per": _case_by_kind("denominator")}
        )
        .select(
            *df.columns,
            "kind",
            round_ratio("_paid", expr("_per * 100"), 4).alias("promo_price"),
            round_ratio(expr("_shelf * _per - _paid"), expr("_shelf * _per"), 4).alias(
                "depth"
            ),
        )
    )


def promo_depth(history: DataFrame) -> DataFrame:
    """Return the promotion terms for every promoted observation with a positive shelf price."""
    base_cols = [*PRODUCT_KEY, "scraped_at", "base_price"]
    promoted = ok_rows(history).where(f"base_price > 0 AND {IS_PROMOTED}")
    terms = with_promotion_terms(promoted.select(*base_cols, "clubcard_price_text"))
    return terms.drop("clubcard_price_text")


def free_unit_promo_depth(history: DataFrame) -> DataFrame:
    """Return the terms of offers with no stated price, such as "3 for 2" and "Buy 2 get 1 free".

    A unit is one whole pack. Price and depth are null unless the offer has both paid and free units.
    """
    base_cols = [*PRODUCT_KEY, "scraped_at", "base_price"]

    def extract_units(pattern: str, group: int) -> Column:
        return extract_number("text", pattern, group, "int")

    buy_qty = extract_units(BUY_GET_PATTERN, 1)
    free_qty = extract_units(BUY_GET_PATTERN, 2)
    total_qty, paid_qty = (
        col(name).cast("decimal(10,0)") for name in ("units_taken", "units_paid")
    )
    is_offer = (paid_qty > 0) & (paid_qty < total_qty)
    shelf_cents = to_cents("base_price").try_cast("decimal(22,2)")
    matches_price_rule = col("text").rlike(
        "|".join(rule.pattern for rule in PROMO_RULES)
    )
    offers = (
        ok_rows(history)
        .where(f"base_price > 0 AND {IS_PROMOTED}")
        .select(*base_cols, normalise("clubcard_price_text").alias("text"))
        .withColumn("text", when(~matches_price_rule, col("text")))
        .select(
            *base_cols,
            when(buy_qty.isNull(), "n_for_m").otherwise("buy_get").alias("kind"),
            coalesce(buy_qty + free_qty, extract_units(N_FOR_M_PATTERN, 1)).alias(
                "units_taken"
            ),
            coalesce(buy_qty, extract_units(N_FOR_M_PATTERN, 2)).alias("units_paid"),
        )
    )
    return filter_without_pushdown(offers, "units_taken IS NOT NULL").withColumns(
        {
            "promo_price": when(
                is_offer, round_ratio(shelf_cents * paid_qty, total_qty * 100, 4)
            ),
            "depth": when(is_offer, round_ratio(total_qty - paid_qty, total_qty, 4)),
        }
    )


def promo_frequency(history: DataFrame) -> DataFrame:
    """Compute the share of observed days on which each product was promoted."""
    offer_counts = (
        ok_rows(history)
        .where(IS_PROMOTED)
        .groupBy(*PRODUCT_KEY)
        .agg(count_distinct("clubcard_price_text").alias("offers"))
    )
    daily_status = (
        ok_rows(history)
        .groupBy(*PRODUCT_KEY, utc_day().alias("date"))
        .agg(expr(f"bool_or({IS_PROMOTED}) AS promoted"))
        .withColumn("promoted_on", when(col("promoted"), col("date")))
    )
    return (
        daily_status.unionByName(offer_counts, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(
            expr("count(date) AS observed_days"),
            expr("count(promoted_on) AS promoted_days"),
            expr("count(promoted_on) / count(date) AS promo_share"),
            expr("coalesce(max(offers), 0) AS distinct_offers"),
            expr("min(promoted_on) AS first_promoted"),
            expr("max(promoted_on) AS last_promoted"),
        )
    )


def _get_daily_promo_status(history: DataFrame) -> DataFrame:
    """Return the closing price, promotion flag and promotion start flag per product and day."""
    observations = ok_rows(history).withColumns(
        {"date": utc_day(), "promoted": expr(IS_PROMOTED)}
    )
    is_promoted = expr("count_if(promoted) > 0 AS promoted")
    closing_price = closing_price_agg()["base_price"].alias("price")
    return (
        aggregate_within_keys(
            observations, PRODUCT_KEY, ["date"], is_promoted, closing_price
        )
        .withColumn(
            "was_promoted", lag("promoted", 1, False).over(product_date_window())
        )
        .withColumn("starts", expr("promoted AND NOT was_promoted"))
    )


def promo_episodes(history: DataFrame) -> DataFrame:
    """Return each product's continuous promotion periods. Unobserved days do not end a period."""
    previous_end = lag("end_date").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("episode")
    )
    return (
        _get_daily_promo_status(history)
        .withColumns(
            {
                "episode": count_if("starts").over(product_date_window()),
                "is_last_day": lead("date").over(product_date_window()).isNull(),
            }
        )
        .where("promoted")
        .groupBy(*PRODUCT_KEY, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("promoted_days"),
            bool_or("is_last_day").alias("is_open"),
        )
        .select(
            *PRODUCT_KEY,
            "start_date",
            "end_date",
            "promoted_days",
            datediff("start_date", previous_end).alias("days_since_previous"),
            "is_open",
        )
    )


def promo_prior_price(history: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each promotion's starting shelf price with the lowest in the lookback window."""
    lookback = product_date_window().rangeBetween(-lookback_days, -1)
    return (
        _get_daily_promo_status(history)
        .withColumns(
            {
                "prior_days": count("price").over(lookback),
                "prior_low": F.min("price").over(lookback),
            }
        )
        .where("starts")
        .selectExpr(
            *PRODUCT_KEY,
            "date AS start_date",
            "price AS start_price",
            "prior_days",
            "prior_low",
            "price > prior_low AS is_raised",
        )
        .withColumn("raise_pct", percent_change("prior_low", "start_price"))
    )
