"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfspark.llm import queries
from shelfspark.llm.embeddings import embedding_near_duplicates, principal_axes
from shelfspark.llm.queries_sql import EMBEDDING_GROUPS
from tests.comparing import assert_rows_equal, collect_records, collect_tuples
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    assert_matches_statement,
    brute_force_components,
)


def make_embeddings_table(rows, element_type=pa.float32()) -> pa.Table:
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(element_type),
        "label": pa.int32(),
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return (
        spark.createDataFrame(make_embeddings_table(rows, element_type))
        .withColumns(extra_columns)
        .repartition(3)
    )


def make_clustered_rows() -> list[tuple]:
    """Build clusters with cosines straddling the threshold, a heavily duplicated vector and label skew."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24)) * np.linspace(2, 0.3, 24)
    points = centres[rng.integers(0, 30, 700)] + rng.normal(0, 0.35, (700, 24))
    points[:100] = points[0]
    labels = rng.choice([0, 0, 0, 1, 2], 700).tolist()
    return list(
        zip(rng.permutation(700).tolist(), points.astype("f4").tolist(), labels)
    )


@pytest.mark.parametrize("options", [{}, {"vectors_per_block": 70}, {"within": None}])
def test_finds_each_near_duplicate_pair_exactly_once(spark, as_on_a_cluster, options):
    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        cosine = math.sumprod(a[1], b[1]) / (math.hypot(*a[1]) * math.hypot(*b[1]))
        return cosine >= 0.93 and (a[2] == b[2] or "within" in options)

    rows = make_clustered_rows()
    groups = brute_force_components({row[0]: row for row in rows}, is_near_duplicate)
    expected = [
        {"vec_id": n, "kept": n == g["component_id"]} | g for n, g in groups.items()
    ]
    assert_rows_equal(
        embedding_near_duplicates(make_embeddings_df(spark, rows), **options), expected
    )


def test_similarity_threshold_boundary(spark):
    rows = [(label, [1.0, 0.0], label) for label in (0, 1)]
    for label, cosine in enumerate((0.93 + 1e-13, 0.93 - 1e-13)):
        rows.append(
            (label + 2, [1e200 * cosine, 1e200 * math.sqrt(1 - cosine**2)], label)
        )
    result_df = embedding_near_duplicates(make_embeddings_df(spark, rows, pa.float64()))
    assert dict(collect_tuples(result_df, "vec_id", "component_id")) == {
        0: 0,
        1: 1,
        2: 0,
        3: 3,
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(None, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0)]
    rows += [(31, [2.0, 4.0], 0), (31, [-5.0, 1.0], 0), (32, [3.0], 0), (33, [4.0], 0)]
    assert sorted(
        collect_tuples(embedding_near_duplicates(make_embeddings_df(spark, rows)))
    ) == [
        *singletons,
        *((30, 1, 30, True), (31, 1, 30, False), (32, 1, 32, True), (33, 1, 32, False)),
    ]
    assert (
        collect_records(embedding_near_duplicates(make_embeddings_df(spark, []))) == []
    )


def test_principal_axes_are_orthonormal_and_sorted_by_energy(spark):
    rows = make_clustered_rows()
    axes = principal_axes(make_embeddings_df(spark, rows))[24]
    assert axes.T @ axes == pytest.approx(np.eye(24), abs=1e-12)
    points = np.array([row[1] for row in rows])
    energy = np.square(points / np.linalg.norm(points, axis=1)[:, None] @ axes).sum(
        axis=0
    )
    assert (np.diff(energy) < 0).all()


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.embedding_groups(spark, small_dir)
    assert_matches_statement(result_df, EMBEDDING_GROUPS, small_dir)
    rows = make_clustered_rows()
    result_df = embedding_near_duplicates(make_embeddings_df(spark, rows))
    assert_matches_statement(
        result_df, EMBEDDING_GROUPS, small_dir, embeddings=make_embeddings_table(rows)
    )
