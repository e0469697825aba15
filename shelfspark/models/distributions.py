"""Per-format price distribution models: price tiers and confidence intervals for the sugar spread.

Both need only the product count at each price. Spark aggregates each format into that histogram,
whose size is bounded by the price range in cents rather than by the number of products.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pandas_udf, transform

from shelfspark.functions.money import to_cents
from shelfspark.operators.relational import null_safe_join
from shelfspark.operators.snapshot import get_current_snapshot
from shelfspark.operators.spread import (
    PRODUCT_COUNTS,
    COMPARED_SUGAR_CLASSES,
    get_latest_comparable,
    spread_metrics,
)
from shelfspark.sources.schemas import FORMAT_KEY, PRODUCT_KEY
from shelfspark.sources.workspace import materialize

DRAWS_PER_BATCH = 200


def _price_counts(products: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_price = products.groupBy(*keys, to_cents("unit_price").alias("price"))
    return by_price.agg(count("*").alias("products"))


def _histogram(condition: str = "true") -> str:
    return f"sort_array(collect_list(if({condition}, struct(price, products), NULL)))"


def price_tiers(history: DataFrame) -> DataFrame:
    """Assign each product a tier within its currency and format: 1 value, 2 mainstream, 3 premium.

    The tiers are three k-medians clusters of the current price per litre, initialised at the first,
    third and fifth sextiles. A price equidistant from two centres is assigned to the lower one.
    """

    @pandas_udf("array<struct<centre: double, products: long>>")
    def k_medians(price_lists: pd.Series, count_lists: pd.Series) -> pd.Series:
        def fit(prices: np.ndarray, counts: np.ndarray) -> list[dict]:
            cum_counts = counts.cumsum()
            ranks = -(-cum_counts[-1] * np.array([1, 3, 5]) // 6)
            centres = prices[cum_counts.searchsorted(ranks)]
            while True:
                tier = np.abs(prices[:, None] - centres).argmin(axis=1)
                sizes = np.bincount(tier, counts, minlength=3).astype("int64")
                # Each tier is a contiguous range of sorted prices, so its median's rank is known.
                ranks = sizes.cumsum() - sizes // 2
                new_centres = np.where(
                    sizes > 0, prices[cum_counts.searchsorted(ranks)], centres
                )
                if (new_centres == centres).all():
                    return [
                        {"centre": c, "products": n} for c, n in zip(centres, sizes)
                    ]
                centres = np.sort(new_centres)

        return pd.Series(map(fit, price_lists, count_lists))

    keys = ["currency", *FORMAT_KEY]
    products = materialize(
        get_current_snapshot(history, [*keys, "unit_price"]).where("unit_price > 0")
    )
    tiers = (
        _price_counts(products, keys)
        .groupBy(*keys)
        .agg(expr(f"{_histogram()} AS histogram"))
        .select(
            *keys, k_medians("histogram.price", "histogram.products").alias("tiers")
        )
    )
    return (
        null_safe_join(products, tiers, keys)
        .withColumn(
            "gaps",
            transform("tiers", lambda t: F.abs(t.centre - to_cents("unit_price"))),
        )
        .withColumn("tier", expr("int(array_position(gaps, array_min(gaps)))"))
        .selectExpr(
            *PRODUCT_KEY,
            *keys,
            "unit_price",
            "tier",
            "element_at(tiers, tier).centre / 100 AS tier_price",
            "element_at(tiers, tier).products AS tier_products",
        )
    )


def spread_intervals(
    history: DataFrame, draws: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each format's spread.

    Only formats with at least two products in each compared sugar class are included.
    Resampling n products is one multinomial draw over the histogram, at a cost independent of n.
    """

    @pandas_udf("array<double>")
    def bootstrap(
        full_prices: pd.Series,
        full_counts: pd.Series,
        zero_prices: pd.Series,
        zero_counts: pd.Series,
    ) -> pd.Series:
        def resample_means(
            prices: np.ndarray, counts: np.ndarray, stream: int
        ) -> np.ndarray:
            rng = np.random.default_rng([seed, stream])
            total = counts.sum()
            sums = [
                (rng.multinomial(total, counts / total, DRAWS_PER_BATCH) * prices).sum(
                    axis=1
                )
                for _ in range(0, draws, DRAWS_PER_BATCH)
            ]
            return np.concatenate(sums) / (100 * total)

        def compute_interval(full: tuple, zero: tuple) -> np.ndarray:
            spreads = resample_means(*full, stream=0) - resample_means(*zero, stream=1)
            return np.quantile(spreads, [0.025, 0.975], method="inverted_cdf")

        histograms = zip(full_prices, full_counts), zip(zero_prices, zero_counts)
        return pd.Series(map(compute_interval, *histograms))

    agg_templates = {
        "products": "sum(if({on_side}, products, 0))",
        "cents": "sum(if({on_side}, products * price, 0))",
        "histogram": _histogram("{on_side}"),
    }
    aggregates = [
        expr(template.format(on_side=f"sugar_class = '{side}'")).alias(f"{side}_{name}")
        for side in COMPARED_SUGAR_CLASSES
        for name, template in agg_templates.items()
    ]
    histogram_cols = [
        f"{side}_histogram.{field}"
        for side in COMPARED_SUGAR_CLASSES
        for field in ("price", "products")
    ]
    return (
        _price_counts(get_latest_comparable(history), [*FORMAT_KEY, "sugar_class"])
        .groupBy(*FORMAT_KEY)
        .agg(*aggregates)
        .where("full_products > 1 AND zero_products > 1")
        .withColumns(spread_metrics() | {"bounds": bootstrap(*histogram_cols)})
        .selectExpr(
            *FORMAT_KEY,
            *PRODUCT_COUNTS,
            "spread_per_litre",
            "bounds[0] AS spread_low",
            "bounds[1] AS spread_high",
        )
    )
