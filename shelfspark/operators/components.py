"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfspark.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, given string edge columns ``node`` and ``other``.

    Each component is labelled with one of its nodes. Isolated nodes are omitted from the result.

    Each iteration contracts every node into the neighbour with the lowest hash (Łącki, Mirrokni and
    Włodarczyk, 2018), which shrinks even a long chain by a constant factor. Once at most
    ``edges_per_task`` edges remain, a single task resolves them with union-find.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > edges_per_task:
        contraction = materialize(_find_min_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        for _ in ("node", "other"):
            edges = edges.join(contraction, "node").selectExpr(
                "other AS node", "component AS other"
            )
        edges = _deduplicate_edges(edges)
    labels = _label_with_union_find(edges)
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = contraction.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ["least(node, other) AS node", "greatest(node, other) AS other"]
    return materialize(edges.where("node != other").selectExpr(*endpoints).distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"if(xxhash64({seed}, node) <= xxhash64({seed}, other), node, other) AS lower_end"
    return (
        edges.selectExpr("explode(array(node, other)) AS node", min_endpoint)
        .groupBy("node")
        .agg(
            expr(
                f"min(struct(xxhash64({seed}, lower_end), lower_end)).lower_end AS component"
            )
        )
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[str, str] = {}

        def find_root(node: str) -> str:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for node, other in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist()
            ):
                parent[find_root(node)] = find_root(other)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node string, component string")
