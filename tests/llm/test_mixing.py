"""Tests for source mixing against a reference that sorts each source by sampling hash."""

import random
from collections import Counter

import pytest

from shelfspark.llm import queries
from shelfspark.llm.mixing import (
    _sampling_hash,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
)
from tests.brute_force import group_by
from tests.comparing import collect_records, collect_tuples
from tests.llm.building import BLANK_TEXTS, make_documents_df, stored, split_words


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "é", "Z", "b", "a10", "a2"]
    docs = make_documents_df(spark, [(1, "", None, source) for source in sources])
    weights = dict(collect_tuples(assign_cyclic_weights(docs, (3, 1, 2))))
    assert weights == {"Z": 3, "a10": 1, "a2": 2, "b": 3, "é": 1, None: 2}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 32, "c": 108, "unweighted": 50}
    docs = make_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights = make_weights_df(spark, a=3, b=1, c=2, absent=9)

    def get_targets(budget: float) -> dict:
        return dict(
            collect_tuples(plan_mix(docs, weights, budget, 2), "source", "target")
        )

    assert get_targets(1.1) == pytest.approx(
        {"a": 20, "b": 64, "c": 136, "unweighted": 0}
    )
    assert get_targets(9.0) == {"a": 20, "b": 64, "c": 216, "unweighted": 0}


def test_thresholds_match_sorted_reference_and_are_monotonic_in_budget(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    rows = [
        (n, "w " * rng.randrange(9), None, rng.choice("aaaaaaabbc"))
        for n in range(20_000)
    ]
    docs = make_documents_df(spark, rows, clashing=False)
    weights = make_weights_df(spark, a=3, b=1, c=2)
    hash_by_doc_id = dict(collect_tuples(docs.select("doc_id", _sampling_hash(0))))
    previous_taken = dict.fromkeys(hash_by_doc_id, 0)
    for budget in (0.31, 1.5):
        plan = collect_records(plan_mix(docs, weights, budget, 2))
        assert len(plan) == len(rows)
        for source_rows in group_by(plan, "source").values():
            full_epochs, remaining = divmod(
                source_rows[0]["target"], source_rows[0]["source_size"]
            )
            for row in sorted(
                source_rows, key=lambda row: hash_by_doc_id[row["doc_id"]]
            ):
                assert row["taken"] == row["size"] * (
                    full_epochs + (2 * remaining >= row["size"])
                )
                remaining -= row["size"]
        assert all(row["taken"] >= previous_taken[row["doc_id"]] for row in plan)
        previous_taken = {row["doc_id"]: row["taken"] for row in plan}


def test_handles_edge_case_rows(spark):
    rows = [(n, text, None, "blank") for n, text in enumerate(BLANK_TEXTS)]
    rows += [(None, "a\xa0b\vc", None, None)] * 2 + [(7, "w " * 200_000, None, "long")]
    docs = make_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights, 1.5, 2)
    assert Counter(row[:5] for row in collect_tuples(plan)) == {
        **{(n, 0, 0, 0, 0): 1 for n in range(3)},
        (None, 2, 4, 8, 4): 2,
        (7, 200_000, 200_000, 299_998, 200_000): 1,
    }
    mixed_df = mix_documents(docs, weights, 1.5, 2)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_tuples(mixed_df, "doc_id", "draw")) == {
        (None, "extra"): 4,
        (7, "extra"): 1,
    }

    empty_df = make_documents_df(spark, [])
    assert (
        collect_records(
            plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,)), 1.5, 2)
        )
        == []
    )


def test_query_meets_targets_within_tolerance_and_is_deterministic(spark, medium_dir):
    plan = collect_records(queries.source_mix(spark, medium_dir).orderBy("doc_id"))
    docs = stored(medium_dir, "documents").sort_by("doc_id").to_pylist()
    assert [row["size"] for row in plan] == [
        len(split_words(doc["text"])) for doc in docs
    ]
    source_groups = group_by(plan, "source").values()
    budget = 1.5 * sum(row["size"] for row in plan)
    assert sum(rows[0]["target"] for rows in source_groups) == pytest.approx(budget)
    for rows in source_groups:
        abs_error = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert abs_error <= max(row["size"] for row in rows) / 2
        assert all(row["taken"] <= 2 * row["size"] for row in rows)
    assert plan == collect_records(
        queries.source_mix(spark, medium_dir).orderBy("doc_id")
    )
