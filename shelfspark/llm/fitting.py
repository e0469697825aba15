"""Train a linear model on groups of rows in parallel and average the weights.

Each group is a random partition small enough for one task. Parameter averaging (McDonald et al.,
2009) needs a single Spark job, whereas synchronous gradient descent needs one per step.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise a function using Adam with linear learning rate decay."""
    weights = initial_weights.astype(float)
    momentum = 0.0
    variance = 0.0
    for step in range(1, steps + 1):
        gradient = grad_fn(weights)
        momentum = 0.8 * momentum + 0.2 * gradient
        variance = 0.95 * variance + 0.05 * gradient**2
        direction = (
            momentum / (1 - 0.8**step) / (np.sqrt(variance / (1 - 0.95**step)) + 1e-9)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights


def fit_and_average(
    df: DataFrame,
    partition_key: Column,
    n_groups: int,
    fit: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    n_weights: int,
) -> np.ndarray:
    """Fit a model on each group and return the averaged vector of ``n_weights`` weights.

    ``fit`` returns a group's weights and their support, the number of rows contributing to each.
    The average is weighted by support, and weights with no support are zero.
    """

    def fit_group(table: pa.Table) -> pa.Table:
        weights, support = fit(table)
        index = np.flatnonzero(support)
        return pa.table(
            {"index": index, "weight": weights[index], "support": support[index]}
        )

    # Sum as decimals so that the result does not depend on aggregation order.
    weighted_sum = F.sum((col("weight") * col("support")).cast("decimal(28, 9)")).cast(
        "double"
    )
    means = (
        df.withColumn("group", pmod(xxhash64(partition_key), lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(fit_group, "index long, weight double, support long")
        .groupBy("index")
        .agg((weighted_sum / F.sum("support")).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(n_weights)
    weights[means["index"].to_numpy()] = means["weight"].to_numpy()
    return weights
