"""Ridge regressions of log price per litre, solved from sufficient statistics computed in Spark."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ln,
    map_from_arrays,
    pandas_udf,
)

from shelfspark.operators.competition import ITEM_KEY
from shelfspark.operators.snapshot import get_current_snapshot
from shelfspark.sources.workspace import materialize

HEDONIC_TERMS = {
    "intercept": "1",
    "ln_litres": "ln(total_litres)",
    "full": "sugar_class <=> 'full'",
    "diet": "sugar_class <=> 'diet'",
    "can": "container <=> 'Can'",
    "glass": "container <=> 'Glass'",
    "multipack": "coalesce(pack_count, 0) > 1",
    "flavoured": "is_flavoured IS TRUE",
}
RETAILER_KEY = ["currency", "retailer"]
# Maximum number of retailers for which the linear system is built and solved directly.
MAX_DIRECT_SOLVE_RETAILERS = 500


def hedonic_prices(history: DataFrame) -> DataFrame:
    """Estimate each attribute's multiplicative effect on the current price per litre, by market.

    Each market is aggregated to one row of second moments, regardless of size, and solved from it.
    """
    attributes = [
        "sugar_class",
        "container",
        "pack_count",
        "total_litres",
        "is_flavoured",
    ]
    variables = HEDONIC_TERMS | {"log_price": "ln(unit_price)"}
    num_terms = len(HEDONIC_TERMS)

    @pandas_udf("array<double>")
    def fit_ridge(market_moments: pd.Series) -> pd.Series:
        penalty = np.diag([0.0] + [1.0] * (num_terms - 1))

        def solve(upper_triangle: np.ndarray) -> np.ndarray:
            moments = np.zeros((num_terms + 1, num_terms + 1))
            moments[np.triu_indices(num_terms + 1)] = upper_triangle
            moments += np.triu(moments, 1).T
            return np.linalg.solve(
                moments[:num_terms, :num_terms] + penalty,
                moments[:num_terms, num_terms],
            )

        return market_moments.map(solve)

    sums = ", ".join(
        f"sum(`{a}` * `{b}`)" for a, b in combinations_with_replacement(variables, 2)
    )
    weights = map_from_arrays(lit(list(HEDONIC_TERMS)), fit_ridge("moments"))
    return (
        get_current_snapshot(history, ["market", "unit_price", *attributes])
        .where("market IS NOT NULL AND unit_price > 0 AND total_litres > 0")
        .selectExpr(
            "market", *(f"double({sql}) AS `{name}`" for name, sql in variables.items())
        )
        .groupBy("market")
        .agg(count("*").alias("products"), expr(f"array({sums}) AS moments"))
        .select("market", "products", explode(weights).alias("term", "weight"))
        .selectExpr("market", "term", "exp(weight) AS factor", "products")
    )


def retailer_price_levels(
    offers: DataFrame, max_direct_retailers: int = MAX_DIRECT_SOLVE_RETAILERS
) -> DataFrame:
    """Estimate price levels by currency and retailer from one ``unit_price`` per item and retailer.

    The model is log price = retailer effect + item effect, with a ridge penalty on the retailer
    effects. Demeaning by item removes the item effects, however many there are, and leaves one
    linear equation per retailer. Every pass over the offers runs in Spark. Only the model itself,
    a few numbers per retailer, is collected to the driver.
    """
    item_key = ["currency", *ITEM_KEY]
    log_price = ln("unit_price")
    premium = log_price - avg(log_price).over(Window.partitionBy(*item_key))
    offers = materialize(offers.select(*item_key, "retailer", premium.alias("premium")))
    retailers = (
        offers.groupBy(*RETAILER_KEY)
        .agg(
            count("*").alias("items_compared"), F.sum("premium").alias("total_premium")
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in RETAILER_KEY])
    )
    spark = offers.sparkSession
    premiums = retailers["total_premium"].to_numpy()
    retailer_index = retailers.select(RETAILER_KEY).append_column(
        "shop", pa.array(np.arange(len(retailers)))
    )
    stockists = offers.join(
        spark.createDataFrame(retailer_index), RETAILER_KEY
    ).groupBy(*item_key)
    stockists = stockists.agg(collect_list("shop").alias("shops")).select("shops")
    solve = (
        _solve_directly
        if len(retailers) <= max_direct_retailers
        else _solve_conjugate_gradient
    )
    levels = pa.array(100 * np.exp(solve(stockists, premiums)))
    return spark.createDataFrame(retailers.append_column("price_level", levels)).drop(
        "total_premium"
    )


def _solve_directly(stockists: DataFrame, premiums: np.ndarray) -> np.ndarray:
    """Sum per-partition coefficient matrices in Spark, then solve the system on the driver."""
    num_retailers = len(premiums)

    def build_partial_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((num_retailers, num_retailers))
        for batch in batches:
            retailer_lists = batch["shops"]
            incidence = np.zeros((len(retailer_lists), num_retailers))
            incidence[
                retailer_lists.value_parent_indices(), retailer_lists.flatten()
            ] = 1
            matrix += np.diag(incidence.sum(0)) - incidence.T @ (
                incidence / incidence.sum(1, keepdims=True)
            )
        cells = np.flatnonzero(matrix)
        yield pa.record_batch({"cell": cells, "value": matrix.flat[cells]})

    partials = stockists.mapInArrow(build_partial_matrix, "cell long, value double")
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    system = np.eye(num_retailers)
    system.flat[cells["cell"].to_numpy()] += cells["value"].to_numpy()
    return np.linalg.solve(system, premiums)


def _solve_conjugate_gradient(stockists: DataFrame, premiums: np.ndarray) -> np.ndarray:
    """Solve by matrix-free conjugate gradient, with one Spark pass per matrix-vector product."""
    stockists = materialize(stockists)

    def matvec(vector: np.ndarray) -> np.ndarray:
        def demean_by_item(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                item_idx = batch["shops"].value_parent_indices().to_numpy()
                retailer_idx = batch["shops"].flatten().to_numpy()
                means = np.bincount(item_idx, vector[retailer_idx]) / np.bincount(
                    item_idx
                )
                yield pa.record_batch(
                    {
                        "shop": retailer_idx,
                        "value": vector[retailer_idx] - means[item_idx],
                    }
                )

        partials = stockists.mapInArrow(demean_by_item, "shop long, value double")
        sums = (
            partials.groupBy("shop")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("shop")
        )
        return vector + sums["value"].to_numpy()

    effects = np.zeros_like(premiums)
    residual = premiums
    direction = premiums
    # All eigenvalues are at least 1, so the residual norm bounds the error in the effects.
    while (squared_norm := residual @ residual) > 1e-22:
        matvec_result = matvec(direction)
        step = squared_norm / (direction @ matvec_result)
        effects = effects + step * direction
        residual = residual - step * matvec_result
        direction = residual + (residual @ residual) / squared_norm * direction
    return effects
