"""An exact Jaccard similarity join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so documents are first assigned to *cells* by prefix filtering.
With shingles sorted by ascending document frequency, two similar documents must share one in their
prefixes. A document is assigned to the cell of each prefix shingle, keyed by the smallest id that
contains the shingle. Shingles shared by near-duplicates therefore map to the same cell, shingles
unique to one document map to no cell, and boilerplate falls outside the prefix.

Texts dominated by one passage are still all assigned to that passage's cell. Positional filtering
(Xiao et al., 2008) handles this skew: a pair is needed only in the cell of its first common
shingle, and its overlap is bounded by the shingles from that position on. A text is pruned from the
cell if too few remain to match even the shortest member. The rest are compared with that member
first.

Within each tile of a cell, a `CountTree` generates candidates, verified against the shingle sets.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from shelfspark.llm.arrays import Ragged, factorise
from shelfspark.llm.corpus import broadcast_if_small, deduplicate_by_id, stage_to_disk
from shelfspark.llm.count_tree import CountTree, count_vectors, meets_threshold
from shelfspark.llm.linking import Pairs, Tiling, with_component_ids, with_nodes
from shelfspark.llm.texts import shingles, word_hashes
from shelfspark.llm.totals import BLOCK_BYTES, Block, block_count, with_corpus_totals
from shelfspark.operators.relational import null_safe_join
from shelfspark.sources.workspace import materialize

SHINGLES_PER_TREE = 1 << 18
# A short document counts as this many shingles, which bounds the number of points in a tree.
MIN_LOAD = 256
WORDS_PER_BATCH = 1 << 20

SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary,"
    " cells array<long>, remaining array<long>, text string"
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    shingles_per_tree: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Texts are split on ASCII whitespace and A-Z is lower-cased. Each document becomes a set of
    ``width``-word shingles, or a single shingle if it has fewer words. Shingles are compared by
    64-bit hash. Two documents are linked if their Jaccard similarity meets the threshold.
    ``n_links`` counts direct links, including exact duplicates, and ``component_id`` is the
    smallest id in the connected component. ``block_bytes`` and ``shingles_per_tree`` limit task
    memory and do not affect the result.

    Counting links is quadratic in the size of the largest near-duplicate cluster. Disabling
    ``count_links`` omits ``n_links`` and computes the same components in linear time.

    Null and blank texts have no shingles or links. Texts are never truncated. Rows are
    deduplicated by id, keeping the text that sorts last. Rows with a null id and all other columns
    are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    n_blocks = block_count(docs, block_bytes)
    sets = with_corpus_totals(
        docs,
        n_blocks,
        _ShingleSetBlock,
        SHINGLE_SETS_SCHEMA,
        threshold=exact_threshold,
        width=width,
    )
    sets = stage_to_disk(sets, "shingle-sets")

    items = with_nodes(sets.select("doc_id", "n_shingles", "fingerprint"), "doc_id")
    nodes = items.where("doc_id = node").select("node", "copies")
    sets = sets.where("size(cells) > 0").withColumnRenamed("doc_id", "node")
    members = _assign_cells(sets.join(nodes, "node", "semi"), exact_threshold)
    cells = members.groupBy("node").agg(collect_list("cell").alias("cells"))
    node_texts = sets.select("node", "text").join(cells.join(nodes, "node"), "node")
    compare = partial(_find_similar_pairs, threshold=exact_threshold, width=width)
    tiling = Tiling(node_texts, shingles_per_tree, compare)
    columns = ["doc_id", "n_shingles", "component_id"]
    if count_links:
        return with_component_ids(items, tiling.counted_components(members)).select(
            *columns, "n_links"
        )
    return with_component_ids(items, tiling.components(members)).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row for the smallest id in each connected component, preserving all columns.

    Edge cases follow `jaccard_join`: blank texts are kept and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_join(docs, threshold, width, count_links=False).where(
        "doc_id != component_id"
    )
    duplicates = broadcast_if_small(duplicates.selectExpr("doc_id AS copy_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["copy_id"], "anti")


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each node to the cells where it has enough remaining shingles to match a member."""
    entries = sets.selectExpr(
        "node",
        "n_shingles",
        "inline(arrays_zip(cells, remaining)) AS (cell, remaining)",
    )
    shortest = entries.groupBy("cell").agg(
        expr("min(struct(n_shingles, node)) AS shortest")
    )
    load_sql = f"greatest(n_shingles, {MIN_LOAD}) AS load"
    return materialize(
        null_safe_join(entries, shortest, ["cell"])
        .where(
            meets_threshold(
                col("remaining"), expr("n_shingles + shortest.n_shingles"), threshold
            )
        )
        .selectExpr("cell", "node", load_sql, "node = shortest.node AS hub")
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> Ragged:
    return shingles(word_hashes(texts), width).as_sets()


class _ShingleSetBlock(Block):
    """Assigns documents to cells using each shingle's document frequency and minimum document id.

    For each cell, ``remaining`` counts the document's shingles from the first one mapped to it.
    """

    combiners = (np.add, np.minimum)
    # Hash collisions here can add a document to a cell but never cause a false negative.
    key_bytes = 4

    def __init__(self, docs: pa.Table, threshold: Fraction, width: int):
        self.docs, self.threshold = docs, threshold
        self.sets = _shingle_sets(docs["text"], width)
        self.keys = self.sets.values

    def amounts(self) -> list[np.ndarray]:
        doc_ids = np.repeat(self.docs["doc_id"].to_numpy(), self.sets.lengths)
        return [np.ones_like(doc_ids), doc_ids]

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        doc_freqs, min_doc_ids = (
            Ragged(column, self.sets.offsets) for column in totals
        )
        sizes = self.sets.lengths
        max_dist = 1 - self.threshold
        prefix_lengths = np.minimum(
            sizes * max_dist.numerator // max_dist.denominator + 1, sizes
        )
        n_singletons = doc_freqs.sums(doc_freqs.values == 1)
        may_match = n_singletons < prefix_lengths
        cells = [[]] * len(sizes)
        remaining = [[]] * len(sizes)
        for row in np.flatnonzero(may_match):
            freq_order = np.lexsort([min_doc_ids[row], doc_freqs[row]])
            prefix_cells = min_doc_ids[row][
                freq_order[n_singletons[row] : prefix_lengths[row]]
            ]
            distinct_cells, first_indices = np.unique(prefix_cells, return_index=True)
            cells[row] = distinct_cells.tolist()
            remaining[row] = (sizes[row] - n_singletons[row] - first_indices).tolist()
        fingerprints = [
            blake2b(self.sets[row], digest_size=16).digest() if size else None
            for row, size in enumerate(sizes)
        ]
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "cells": pa.array(cells, pa.list_(pa.int64())),
                "remaining": pa.array(remaining, pa.list_(pa.int64())),
                "text": pc.if_else(may_match, self.docs["text"], None),
            }
        )


def _find_similar_pairs(
    tile: pa.Table, low: np.ndarray, high: np.ndarray, threshold: Fraction, width: int
) -> Pairs:
    """Yield the tile's similar pairs. Each pair is emitted only in its lowest-id shared cell."""
    sets = _shingle_sets(tile["text"], width)
    points, sizes = count_vectors(sets), sets.lengths
    cell_lists = tile["cells"].combine_chunks()
    cells = Ragged(cell_lists.values.to_numpy(), cell_lists.offsets.to_numpy())
    lower_cell_bits = _BitSets(cells.where(cells.values < tile["cell"][0].as_py()))
    shingle_bits = _BitSets(sets)
    for query, point in CountTree(points[high]).search(points[low], threshold):
        left, right = low[query], high[point]
        should_verify = (left < right) & (lower_cell_bits.overlaps(left, right) == 0)
        left = left[should_verify]
        right = right[should_verify]
        is_match = meets_threshold(
            shingle_bits.overlaps(left, right), sizes[left] + sizes[right], threshold
        )
        yield left[is_match], right[is_match]


class _BitSets:
    """A bit matrix with one row per set and one column per item found in at least two sets."""

    def __init__(self, sets: Ragged):
        _, codes = factorise(sets.values)
        is_repeated = np.bincount(codes) > 1
        is_shared = is_repeated[codes]
        column = (np.cumsum(is_repeated) - 1)[codes[is_shared]]
        n_words = int(is_repeated.sum()) // 64 + 1
        self.bits = np.zeros((len(sets), n_words), np.uint64)
        bitmask = np.uint64(1) << (column & 63).astype(np.uint64)
        np.add.at(
            self.bits.ravel(), sets.owners[is_shared] * n_words + (column >> 6), bitmask
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(left), np.int64)
        batch_size = WORDS_PER_BATCH // self.bits.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            counts[batch] = np.bitwise_count(
                self.bits[left[batch]] & self.bits[right[batch]]
            ).sum(1)
        return counts
