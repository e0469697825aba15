"""An R-tree over the count vectors of sets (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its token count per group. The sum of
the element-wise minima of two vectors is an upper bound on the sets' overlap. The upper corner of
a node's bounding box gives that bound for every set under the node, so searches can prune subtrees.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from shelfspark.llm.arrays import Ragged, concat_ranges

FANOUT = 8
TOKENS_PER_GROUP = 4
MAX_COUNTS_PER_BATCH = 1 << 21

Values = TypeVar("Values", np.ndarray, Column)


def count_vectors(sets: Ragged) -> np.ndarray:
    """Build a count vector for each set of hashes. Small groups keep unrelated sets far apart."""
    n_groups = len(sets.values) // (len(sets) * TOKENS_PER_GROUP) + 1
    flat_indices = sets.owners * n_groups + (sets.values % np.uint64(n_groups)).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(sets) * n_groups)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(len(sets), n_groups)


def meets_threshold(overlap: Values, size_sum: Values, threshold: Fraction) -> Values:
    """Check the Jaccard threshold in integer arithmetic, given two sets' overlap and total size."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """A bulk-loaded R-tree. The children of node ``i`` start at ``FANOUT * i`` one level down."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self.order = _packing_order(np.column_stack([sizes, points]))
        corners = points[self.order]
        min_sizes = sizes[self.order]
        self.levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            child_starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, child_starts)
            min_sizes = np.minimum.reduceat(min_sizes, child_starts)
            self.levels.insert(0, (corners, min_sizes))

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (query, point) index pairs that pass the overlap bound."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        batch_size = max(
            1, MAX_COUNTS_PER_BATCH // (len(self.order) * queries.shape[1])
        )
        for start in range(0, len(queries), batch_size):
            query = np.arange(start, min(start + batch_size, len(queries)))
            node = np.zeros_like(query)
            for corners, min_sizes in self.levels:
                n_children = np.minimum(FANOUT, len(corners) - FANOUT * node)
                query = np.repeat(query, n_children)
                node = concat_ranges(FANOUT * node, n_children)
                max_overlap = np.minimum(queries[query], corners[node]).sum(
                    axis=1, dtype=np.int64
                )
                candidate_size = np.maximum(min_sizes[node], max_overlap)
                may_match = meets_threshold(
                    max_overlap, sizes[query] + candidate_size, threshold
                )
                query, node = query[may_match], node[may_match]
            yield query, self.order[node]


def _packing_order(points: np.ndarray) -> np.ndarray:
    """Return the bulk-load order: recursively sort by the widest axis and split into full subtrees."""
    if len(points) <= FANOUT:
        return np.arange(len(points))
    order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(points):
        subtree_size *= FANOUT
    parts = np.split(order, range(subtree_size, len(points), subtree_size))
    return np.concatenate([part[_packing_order(points[part])] for part in parts])
