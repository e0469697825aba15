"""Run tiled pairwise comparisons within cells and group the matches into connected components.

Identical items are first deduplicated into one *node* with a ``copies`` count. A cell of any size
is split into blocks, and a *tile* is a pair of blocks compared by one task. The task emits each
node's link count and one spanning forest edge, so the matching pairs are never materialized.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from shelfspark.operators.components import connected_components
from shelfspark.operators.relational import null_safe_join
from shelfspark.sources.workspace import materialize

BLOCKS_PER_TASK = 8
TILE_KEY = ["cell", "low", "high"]

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tiling:
    """A tiled pairwise comparison of the members of each cell.

    ``contents`` holds each ``node``, its ``copies`` and any columns ``compare`` needs. ``compare``
    receives a tile's rows and the row indices of its two blocks, which may be the same block, and
    yields each linked pair of rows once, with the lower index on the left. Members have a ``cell``,
    a ``node`` and the node's ``load``. ``block_load`` is the target total load per block.
    """

    contents: DataFrame
    block_load: int
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], Pairs]

    def counted_components(self, members: DataFrame) -> DataFrame:
        """Return ``node``, ``component_id`` and the ``links`` count for each linked node.

        Counting links requires comparing every tile, so the cost is quadratic in the cell size.
        """
        edges = self._compare(self._place(members.withColumn("settled", lit(False))))
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        return _label_components(edges).join(link_counts, "node")

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``component_id`` for each linked node.

        Members also need a ``hub`` flag marking the one node per cell most likely to have links.
        The first pass compares each block with the hub and its neighbouring blocks, which is enough
        to connect a cluster of near-duplicates. Members of a cell's largest component are then
        marked ``settled``, since further links among them are redundant. The second pass only
        compares tiles with other members, so the cost of a cluster is linear in its size.
        """
        assignments = self._place(
            members.withColumn("settled", lit(False)), neighbours_only=True
        )
        edges = self._compare(assignments)
        labels = _label_components(edges)
        pending = assignments.where("blocks > 2 AND low = high AND NOT hub").select(
            *members.columns
        )
        if pending.isEmpty():
            return labels
        labelled = materialize(pending.join(labels, "node", "left"))
        sizes = labelled.dropna().groupBy("cell", "component_id").count()
        largest = sizes.groupBy("cell").agg(
            expr("max(struct(count, component_id)) AS largest")
        )
        members = null_safe_join(labelled, largest, ["cell"], "left").selectExpr(
            *members.columns, "(component_id = largest.component_id) IS TRUE AS settled"
        )
        return _label_components(edges.union(self._compare(self._place(members))))

    def _place(self, members: DataFrame, neighbours_only: bool = False) -> DataFrame:
        """Assign members to tiles, one row per assignment. Settled blocks have negative ids."""

        def count_blocks(predicate: str) -> Column:
            load = F.sum(expr(f"if({predicate}, load, 0)"))
            return least(ceil(load / self.block_load), count_if(expr(predicate)))

        members = materialize(members)
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("members"),
            count_blocks("NOT settled").alias("blocks"),
            count_blocks("settled").alias("settled_blocks"),
        )
        block_expr = "if(settled, -1 - pmod(xxhash64(node), settled_blocks), pmod(xxhash64(node), blocks))"
        other_blocks_expr = "sequence(if(settled, 0, -settled_blocks), blocks - 1)"
        side_expr = "block"
        if neighbours_only:
            neighbours_expr = (
                "sequence(greatest(block - 1, 0), least(block + 1, blocks - 1))"
            )
            other_blocks_expr = f"if(hub, {other_blocks_expr}, {neighbours_expr})"
            side_expr = "if(hub, other, block)"
        return materialize(
            null_safe_join(
                members, cell_stats.where("members > 1 AND blocks > 0"), ["cell"]
            )
            .withColumn("block", expr(block_expr))
            .withColumn("other", explode(expr(other_blocks_expr)))
            .withColumn("block", expr(side_expr))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .select(*members.columns, "blocks", "block", "low", "high")
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Compare each tile and return ``node``, ``root`` and ``links`` for its linked nodes."""
        compare = self.compare

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
            block_ids = tile["block"].to_numpy()
            sides = [
                np.flatnonzero(block_ids == tile[side][0].as_py())
                for side in ("low", "high")
            ]
            return _summarise_tile(
                tile, compare(tile, *sides) if all(map(len, sides)) else iter(())
            )

        n_blocks = (
            assignments.agg(F.sum("load")).first()[0] or 0
        ) // self.block_load + 1
        n_cores = assignments.sparkSession.sparkContext.defaultParallelism
        return materialize(
            assignments.join(self.contents, "node")
            .repartition(
                max(n_blocks // BLOCKS_PER_TASK, min(n_blocks, 4 * n_cores)), *TILE_KEY
            )
            .groupBy(*TILE_KEY)
            .applyInArrow(compare_tile, "node long, root long, links long")
        )


def _summarise_tile(tile: pa.Table, pairs: Pairs) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _label_components(tile_edges: DataFrame) -> DataFrame:
    edges = tile_edges.selectExpr("string(node) AS node", "string(root) AS other")
    labels = materialize(
        connected_components(edges).selectExpr("bigint(node) node", "component")
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return null_safe_join(labels, component_ids, ["component"]).drop("component")


def with_component_ids(items: DataFrame, components: DataFrame) -> DataFrame:
    """Join `Tiling` results onto items, adding ``component_id`` and, if counted, ``n_links``."""
    joined = null_safe_join(items, components, ["node"], "left")
    if "links" in components.columns:
        joined = joined.withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
    return joined.withColumn("component_id", coalesce("component_id", "node"))


def with_nodes(items: DataFrame, id_col: str) -> DataFrame:
    """Add ``node`` and ``copies``, the minimum id and the item count for each ``fingerprint``.

    Items with a null fingerprint are treated as unique.
    """
    fingerprint_groups = (
        items.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min(id_col).alias("node"), count("*").alias("copies"))
    )
    defaults = {"node": coalesce("node", id_col), "copies": coalesce("copies", lit(1))}
    joined = null_safe_join(items, fingerprint_groups, ["fingerprint"], "left")
    return materialize(joined.withColumns(defaults).drop("fingerprint"))
