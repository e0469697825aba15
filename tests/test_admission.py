"""Tests for product card admission (filtering, deduplication and SKU caps) and run output records."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from shelfspark.functions.markup import parse_cards
from shelfspark.operators import admission, page_cap, records
from shelfspark.operators.page_cap import ARCHIVE_ORDER, CARDS_PER_TASK, apply_page_cap
from shelfspark.plans import cards as plans
from shelfspark.sources.tables import Catalog
from tests import brute_force
from tests.building import make_card, make_input_df, page, make_retailer
from tests.comparing import assert_rows_equal, collect_tuples
from tests.expected import run_records


def make_page_cards(pages, **overrides) -> list[dict]:
    return [
        make_card(sku, query_idx, position, **overrides)
        for query_idx, skus in enumerate(pages)
        for position, sku in enumerate(skus)
    ]


def catalog(spark, cap: int = 60, brands: tuple[str, ...] = ()) -> Catalog:
    allowed_brands = [{"retailer": "a", "brand": brand} for brand in brands]
    return Catalog(
        make_input_df(spark, "retailers", [make_retailer(cap=cap)]),
        make_input_df(spark, "allowed_brands", allowed_brands),
    )


def test_brand_filter_is_case_insensitive_and_does_not_trim(spark):
    brands = ["ÉCUMA", "écuma ", "Rival", None, "Pop"]
    rows = [
        make_card(brand=brand, retailer=retailer)
        for retailer in "ab"
        for brand in brands
    ]
    allowed_brands = catalog(
        spark, brands=("Écuma", "éCUMA", "", "Pop ")
    ).allowed_brands
    filtered_df = admission.filter_brands(
        make_input_df(spark, "product_cards", rows), allowed_brands
    )
    assert_rows_equal(filtered_df.select("card_id"), [rows[0], rows[3], *rows[5:]])


def test_deduplication_keeps_first_eligible_card(spark):
    rows = [make_card("A", raw_text="sold out"), make_card("B", 0, 1, brand="Rival")]
    rows += make_page_cards(["", "ABA", "A"])
    allowed_brands = catalog(spark, brands=("Fizzo",)).allowed_brands
    eligible_df = admission.filter_eligible_cards(
        make_input_df(spark, "product_cards", rows), allowed_brands
    )
    assert_rows_equal(
        admission.get_first_card_per_sku(eligible_df).select("card_id"), rows[2:4]
    )


def test_page_and_run_caps_on_overlapping_pages(spark):
    cards = make_input_df(spark, "product_cards", make_page_cards(["ABCD", "CDEF"]))
    retailer_catalog = catalog(spark, cap=2)
    page_capped_df = admission.cap_per_page(cards, retailer_catalog.retailers)
    assert sorted(collect_tuples(page_capped_df, "sku", "query_idx")) == [
        ("A", 0),
        ("B", 0),
        ("D", 1),
        ("E", 1),
    ]
    run_capped_df = admission.cap_per_run(cards, retailer_catalog.retailers)
    assert sorted(collect_tuples(run_capped_df, "position", "sku", "refused_skus")) == [
        (1, "A", 4),
        (2, "B", 4),
    ]
    assert collect_tuples(admission.admission_funnel(cards, retailer_catalog)) == [
        ("a", "r", 8, 0, 0, 2, 2, 4)
    ]


@pytest.mark.parametrize("limit", [admission.cap_per_page, admission.cap_per_run])
def test_extreme_and_missing_caps(spark, limit):
    caps = {"none": 0, "negative": -5, "huge": 2**31 - 1}
    skus = [str(n) for n in range(70)]
    rows = [
        row
        for retailer in [*caps, "unlisted"]
        for row in make_page_cards([skus], retailer=retailer)
    ]
    retailers = make_input_df(
        spark, "retailers", [make_retailer(*entry) for entry in caps.items()]
    )
    admitted_counts = (
        limit(make_input_df(spark, "product_cards", rows), retailers)
        .groupBy("retailer")
        .count()
    )
    assert dict(collect_tuples(admitted_counts)) == {
        "huge": 70,
        "unlisted": admission.DEFAULT_SKU_CAP,
    }


def _make_random_runs() -> list[tuple[int, list]]:
    rng = random.Random(11)
    skus = [str(n) for n in range(25)]
    return [
        (cap, [rng.choices(skus, k=rng.randrange(12)) for _ in range(rng.randrange(9))])
        for cap in (0, 1, 2, 3, 5)
        for _ in range(8)
    ]


def _make_cascading_overflow_run() -> list[tuple[int, list]]:
    """Build a run where each page's last SKU exceeds the cap and reappears on the next page, overflowing it too."""
    return [(1, [[f"link{n}", f"own{n}", f"link{n + 1}"] for n in range(11)])]


@pytest.mark.parametrize(
    "runs, cards_per_task, needs_slices",
    [
        (_make_random_runs(), CARDS_PER_TASK, False),
        (_make_random_runs(), 3, False),
        (_make_random_runs() + [(2, ["ABCD" * 100, "CDEF"])], 100, False),
        (_make_cascading_overflow_run(), 10, True),
    ],
    ids=["one pass", "claims", "mostly copies", "slices"],
)
def test_each_page_cap_strategy_matches_brute_force(
    spark, as_on_a_cluster, settings, runs, cards_per_task, needs_slices
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows, expected = [], []
    for run_idx, (cap, pages) in enumerate(runs):
        run_key = {"retailer": str(cap), "run_id": str(run_idx)}
        rows += make_page_cards(pages, **run_key)
        expected += [
            run_key | {"query_idx": idx, "sku": sku, "card_pos": pages[idx].index(sku)}
            for idx, sku in brute_force.within_page_cap(pages, cap)
        ]
    cards = make_input_df(spark, "product_cards", rows).withColumn(
        "cap", expr("int(retailer)")
    )
    with patch.object(
        page_cap, "_seat_in_slices", wraps=page_cap._seat_in_slices
    ) as slices_spy:
        admitted_df = apply_page_cap(cards, ARCHIVE_ORDER, cards_per_task)
    assert slices_spy.called == needs_slices
    assert_rows_equal(admitted_df.select(*expected[0]), expected)


def test_only_key_columns_of_over_cap_runs_are_sent_to_python(spark):
    within_cap_rows = make_page_cards(["AB", "BACD"], run_id="calm")
    over_cap_rows = make_page_cards(["ABC"], run_id="crowded")
    retailers = catalog(spark, cap=2).retailers
    with patch.object(
        page_cap, "_seat_in_one_pass", wraps=page_cap._seat_in_one_pass
    ) as one_pass_spy:
        assert (
            admission.cap_per_page(
                make_input_df(spark, "product_cards", within_cap_rows), retailers
            ).count()
            == 4
        )
        assert not one_pass_spy.called
        admission.cap_per_page(
            make_input_df(spark, "product_cards", within_cap_rows + over_cap_rows),
            retailers,
        )
    udf_input_df = one_pass_spy.call_args.args[0]
    assert (
        collect_tuples(udf_input_df, "run_id") == [("crowded",)] * 3
        and "raw_text" not in udf_input_df.columns
    )


def test_parser_error_fails_only_affected_page(spark):
    def failing_parser(html: str) -> list[tuple]:
        return [][0] if "Wrapper-X" in html else parse_cards(html)

    pages = make_input_df(
        spark, "listing_pages", [page("AX", 0), page("AB", 1), page("", 2, html=None)]
    )
    result_df = records.run_records(pages, catalog(spark), parser=failing_parser)
    assert sorted(collect_tuples(result_df, "query_idx", "status", "product_id")) == [
        (0, "PARSE_ERROR:IndexError", "query:fizzo"),
        *((1, "OK", sku) for sku in "AB"),
    ]


def test_cap_applies_separately_to_duplicate_pages(spark):
    pages = make_input_df(spark, "listing_pages", [page("ABCDEFG"), page("ABCDEFG")])
    product_ids = collect_tuples(
        records.run_records(pages, catalog(spark, cap=2)), "product_id"
    )
    assert sorted(sku for (sku,) in product_ids) == list("ABDE")


def test_fetch_failures_appear_in_error_records_and_run_health(spark):
    rows = [
        page("A", number=1),
        page("B", number=1, http_status=403),
        page(number=2, http_status=500, fetch_error="Timeout"),
        page(number=2, http_status=None),
        page(number=3, html=None),
    ]
    pages = make_input_df(spark, "listing_pages", rows)
    result_df = records.run_records(pages, catalog(spark))
    assert sorted(collect_tuples(result_df, "status", "product_id", "card_pos")) == [
        ("HTTP_403", "query:fizzo", -1),
        ("OK", "A", 0),
        ("PARSE_ERROR:Timeout", "query:fizzo", -1),
        ("PARSE_ERROR:Unknown", "query:fizzo", -1),
    ]
    health = sorted(collect_tuples(records.run_health(pages, result_df)))
    assert [row[2:] for row in health] == [(1, 2, True), (0, 2, False), (0, 0, False)]


@pytest.mark.parametrize("tables", ["rough_dir", "medium_dir"])
def test_run_records_and_listing_match_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = run_records(data_dir)
    assert_rows_equal(plans.run_records(spark, data_dir), expected)

    def sort_key(row: dict) -> tuple:
        tiebreaker = row["query_idx"], row["page_id"], row["card_pos"]
        return row["sugar_class"], row["unit_price"] or 0, tiebreaker

    runs = brute_force.group_by(
        brute_force.filter_observations(expected), "retailer", "run_id"
    )
    expected_listing = [
        row | {"position": position}
        for rows in runs.values()
        for position, row in enumerate(sorted(rows, key=sort_key), 1)
    ]
    assert_rows_equal(plans.run_listing(spark, data_dir), expected_listing)
