"""Test the physical plan properties that affect query scalability."""

import re

import pytest

from shelfspark.plans.registry import discover_queries

QUERIES = discover_queries()
# Maximum shuffle count for each query that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    "parse_card_text": 0,
    "classify_titles": 0,
    "price_per_litre": 0,
    "failure_rows": 0,
    "search_targets": 0,
    "approx_price_quantiles": 1,
    "daily_trend": 2,
    "daily_price_panel": 2,
    "price_changes": 2,
    "price_outliers": 2,
    "promo_episodes": 2,
    "promo_prior_price": 2,
    "shrinking_packs": 2,
    "fetch_outages": 2,
}


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_native_queries_avoid_python_udfs_and_extra_shuffles(plan, name):
    plan_text = plan(name)
    assert parse_plan_nodes(plan_text).count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name", ["latest_prices", "sugar_tax_spread", "first_seen_dedup"]
)
def test_partial_window_group_limit_runs_before_shuffle(plan, name):
    assert "row_number(), 1, Partial" in plan(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("daily_trend")
    assert "EqualTo(status,OK)" in plan_text and "title" not in plan_text
    assert "html" not in plan("failure_rows") + plan("catalog_coverage")


@pytest.mark.parametrize(
    "name", ["extract_cards", "markup_drift", "sugar_class_conflicts"]
)
def test_markup_is_parsed_once(plan, name):
    assert parse_plan_nodes(plan(name)).count("ArrowEvalPython") == 1


def test_json_is_parsed_once_when_filtering_on_verdict(plan):
    assert plan("union_history").count("from_json") == 1
