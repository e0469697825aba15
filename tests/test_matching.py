"""Tests comparing graph and similarity operators with brute-force reference implementations."""

import random

import pytest

from shelfspark.operators.components import EDGES_PER_TASK, connected_components
from shelfspark.operators.identity import product_identity_groups
from shelfspark.operators.similarity import similar_titles
from shelfspark.operators.term_cover import MATCHES_PER_TASK, search_term_cover
from shelfspark.plans import learning, monitoring
from shelfspark.plans.cards_sql import ELIGIBLE_CARDS
from shelfspark.sources.tables import read_history
from tests import brute_force
from tests.building import make_card, make_input_df, make_observation, read_rows
from tests.comparing import (
    assert_rows_equal,
    collect_records,
    fetch_sql_records,
    collect_tuples,
)


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 20, 0])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(4)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(100)] * 2
    edges += [(f"a{rng.randrange(90)}", f"b{rng.randrange(90)}") for _ in range(100)]
    labels_df = connected_components(
        spark.createDataFrame(edges, ["node", "other"]), edges_per_task
    )
    components = brute_force.group_by(collect_records(labels_df), "component").values()
    expected = brute_force.components(edges)
    actual = [sorted(row["node"] for row in rows) for rows in components]
    assert sorted(actual) == sorted(map(sorted, expected))


def test_groups_products_by_title_key_or_retailer_product_url(spark):
    def make_product(key: str, title: str | None, url: str | None) -> dict:
        return make_observation(key[1], retailer=key[0], title=title, source_url=url)

    rows = [
        make_product("a2", "Fizzo 1.5 L", None),
        make_product("b1", "FIZZO-1.5L", "/p/1"),
    ]
    rows += [make_product("b2", None, "/p/1"), make_product("c1", "Fizzo 15 L", "/p/1")]
    rows += [
        make_product(key, "!", url) for key in ("d1", "d2") for url in ("/s?q=x", "")
    ]
    groups_df = product_identity_groups(make_input_df(spark, "price_history", rows))
    assert sorted("".join(map(str, row)) for row in collect_tuples(groups_df)) == [
        *("a2a232", "b1a232", "b2a232"),
        *("c1c111", "d1d111", "d2d211"),
    ]


@pytest.mark.parametrize("tables", ["rough_dir", "medium_dir"])
def test_identity_groups_match_brute_force(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.find_identity_groups(read_rows(data_dir, "price_history"))
    assert_rows_equal(learning.product_identity_groups(spark, data_dir), expected)


def assert_close_matches(matches_df, history: list[dict], tolerance: float) -> None:
    similarities = brute_force.compute_title_similarities(history)
    best_scores = {
        key: max(scores.values(), default=0) for key, scores in similarities.items()
    }
    rows = collect_tuples(matches_df)
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in best_scores if best_scores[key] >= 0.7
    )
    for brand, key, match, similarity in rows:
        assert similarity == similarities[brand, key][match]
        assert similarity >= max(best_scores[brand, key] - tolerance, 0.7)


@pytest.mark.parametrize("slack", [0.04, 0])
def test_matches_all_titles_meeting_similarity_threshold(spark, medium_dir, slack):
    matches_df = similar_titles(read_history(spark, medium_dir), slack=slack)
    assert_close_matches(matches_df, read_rows(medium_dir, "price_history"), slack)


def test_similarity_of_short_repetitive_and_near_duplicate_titles(
    spark, as_on_a_cluster
):
    rng = random.Random(6)
    titles = ["".join(rng.choices("abç𝐝", k=rng.randrange(14))) for _ in range(400)]
    titles += [f"Fizzo Zero Sugar Bottle, batch {n}" for n in range(150)]
    rows = [
        make_observation(title=t, brand=rng.choice(["Fizzo", "FIZZO"]))
        for t in [*titles, None]
    ]
    for brand in ("Unknown", "unknown", None):
        rows += [make_observation(title=title, brand=brand) for title in titles[-2:]]
    matches_df = similar_titles(make_input_df(spark, "price_history", rows), slack=0.04)
    assert_close_matches(matches_df, rows, 0.04)


@pytest.mark.parametrize(
    "brand", [{}, {"brand": "Hot"}], ids=["own brands", "one hot brand"]
)
def test_neighbour_search_alone_has_high_recall(
    spark, medium_dir, as_on_a_cluster, brand
):
    brand_title_pairs = {
        (row["brand"], row["title"]) for row in read_rows(medium_dir, "price_history")
    }
    history = [
        make_observation(brand=original_brand, title=title) | brand
        for original_brand, title in brand_title_pairs
    ]
    similarities = brute_force.compute_title_similarities(history)
    best_scores = {
        key: max(scores.values(), default=0) for key, scores in similarities.items()
    }
    matches = collect_tuples(
        similar_titles(make_input_df(spark, "price_history", history))
    )
    assert all(0.7 <= row[3] == similarities[row[:2]][row[2]] for row in matches)
    keys_within_tolerance = {
        row[:2] for row in matches if row[3] >= best_scores[row[:2]] - 0.04
    }
    assert len(keys_within_tolerance) >= 0.99 * sum(
        similarity >= 0.7 for similarity in best_scores.values()
    )


def test_term_cover_of_archived_cards_matches_greedy_set_cover(spark, medium_dir):
    expected = brute_force.greedy_set_cover(
        fetch_sql_records(ELIGIBLE_CARDS, medium_dir)
    )
    assert_rows_equal(monitoring.search_term_cover(spark, medium_dir), expected)


@pytest.mark.parametrize("finds_per_task", [MATCHES_PER_TASK, 40, 0])
def test_parallel_term_cover_matches_greedy_set_cover(
    spark, as_on_a_cluster, finds_per_task
):
    rng = random.Random(8)
    rows = [
        make_card(
            str(rng.randrange(size)), rng.randrange(size // 3), retailer=str(size)
        )
        for size in (6, 12, 45)
        for _ in range(2 * size)
    ]
    cover_df = search_term_cover(
        make_input_df(spark, "product_cards", rows), finds_per_task
    )
    assert_rows_equal(cover_df, brute_force.greedy_set_cover(rows))
