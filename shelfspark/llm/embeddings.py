"""Exact near-duplicate detection for embeddings, using tiled comparison along principal axes.

Unit vectors are rotated so that the leading dimensions hold most of their norm. Each tile
accumulates dot products a few dimensions at a time. The remainder is bounded by the product of the
two suffix norms, so a vector is pruned once none of its pairs can reach the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from shelfspark.llm.corpus import deduplicate_by_id
from shelfspark.llm.linking import Pairs, Tiling, with_component_ids, with_nodes
from shelfspark.sources.workspace import materialize

VECTORS_PER_BLOCK = 4096
VECTORS_PER_BATCH = 256
PRUNING_STAGES = 4
# Exceeds the rounding error of a rotated dot product, so pruning never drops a true match.
ROUNDING_TOLERANCE = 1e-9


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Two vectors are linked if they match on the ``within`` column (unless it is None), have the same
    dimension, and their double-precision cosine similarity meets the threshold. Identical vectors
    have similarity 1. ``n_links`` counts direct links. ``component_id`` is the smallest id in the
    connected component, and that vector is kept. The block size limits task memory and does not
    affect the result.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null ``within`` value. Rows are deduplicated by id, keeping the vector that sorts last.
    Rows with a null id and all other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    group = col(within) if within else lit(0)
    vectors = vectors.select(
        col("vec_id").cast("long"), "embedding", group.alias("group")
    )
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    is_valid = expr(
        "group IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    fingerprint = unhex(sha2(to_json(struct("group", "embedding")), 256))
    metadata = vectors.select(
        "vec_id",
        to_json(struct("group", size("embedding"))).alias("cell"),
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    metadata = materialize(metadata).withColumn(
        "usable", col("fingerprint").isNotNull()
    )
    items = with_nodes(metadata, "vec_id")
    nodes = items.where("usable AND vec_id = node")
    node_vectors = vectors.selectExpr("vec_id AS node", "embedding").join(
        nodes.select("node", "copies"), "node"
    )
    compare = partial(
        _find_similar_pairs,
        axes=principal_axes(vectors.where(is_valid)),
        threshold=threshold,
    )
    members = nodes.selectExpr("cell", "node", "1 AS load")
    components = Tiling(node_vectors, vectors_per_block, compare).counted_components(
        members
    )
    return with_component_ids(items, components).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the rotation onto the unit vectors' principal axes for each embedding size.

    The moments are not centred, since centring would change the cosine similarities.
    """

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                normalised = _l2_normalise(
                    _to_scaled_matrix(batch["embedding"].filter(dims == dim))
                )
                moments[dim] = moments.get(dim, 0) + normalised.T @ normalised
        for dim, moment in moments.items():
            flat_indices = np.arange(moment.size)
            columns = [np.full_like(flat_indices, dim), flat_indices, moment.ravel()]
            yield pa.record_batch(columns, names=["length", "entry", "moment"])

    totals = (
        vectors.select("embedding")
        .mapInArrow(compute_second_moments, "length long, entry long, moment double")
        .groupBy("length", "entry")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("entry")
    )
    dims = totals["length"].to_numpy()
    moments = totals["moment"].to_numpy()
    return {
        dim: np.linalg.eigh(moments[dims == dim].reshape(dim, dim))[1][:, ::-1]
        for dim in np.unique(dims).tolist()
    }


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to doubles, scaling each row exactly by a power of two so squares cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    tile: pa.Table,
    low: np.ndarray,
    high: np.ndarray,
    axes: dict[int, np.ndarray],
    threshold: float,
) -> Pairs:
    matrix = _to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    rotated = _l2_normalise(matrix) @ axes[matrix.shape[1]]
    stages = [
        (
            np.ascontiguousarray(rotated[:, start:stop]),
            np.linalg.norm(rotated[:, stop:], axis=1),
        )
        for start, stop in pairwise(
            np.unique(np.linspace(0, matrix.shape[1], PRUNING_STAGES + 1, dtype=int))
        )
    ]
    batches = [
        np.array_split(side, len(side) // VECTORS_PER_BATCH + 1) for side in (low, high)
    ]
    for left_batch, right_batch in product(*batches):
        if left_batch[0] < right_batch[-1]:
            left, right, cosine = _prune_pairs(
                stages, left_batch, right_batch, threshold - ROUNDING_TOLERANCE
            )
            # Recompute borderline pairs from the unrotated vectors to avoid rotation error.
            borderline = cosine < threshold + ROUNDING_TOLERANCE
            a, b = left[borderline], right[borderline]
            cosine[borderline] = np.vecdot(matrix[a], matrix[b]) / (norms[a] * norms[b])
            yield left[cosine >= threshold], right[cosine >= threshold]


def _prune_pairs(
    stages: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    cutoff: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pairs whose upper bound meets ``cutoff`` at every stage, with their dot products."""
    dots = np.zeros((len(left), len(right)))
    for subvectors, suffix_norms in stages:
        dots += subvectors[left] @ subvectors[right].T
        may_match = dots + np.outer(suffix_norms[left], suffix_norms[right]) >= cutoff
        may_match &= left[:, None] < right
        rows = may_match.any(axis=1)
        columns = may_match.any(axis=0)
        left = left[rows]
        right = right[columns]
        dots = dots[rows][:, columns]
        if not dots.size:
            break
    rows, columns = np.nonzero((dots >= cutoff) & (left[:, None] < right))
    return left[rows], right[columns], dots[rows, columns]
