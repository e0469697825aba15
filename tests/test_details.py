"""Tests for extracting facts and offers from synthetic product pages, some deliberately malformed."""

import random

from shelfspark.operators import details
from shelfspark.plans import history as history_plans
from shelfspark.plans import pricing
from tests import brute_force
from tests.building import (
    at,
    day,
    detail_page,
    make_input_df,
    make_observation,
    read_rows,
)
from tests.comparing import assert_rows_equal, collect_tuples


def table(*rows: str) -> str:
    cells = ("".join(f"<td> {cell} </td>" for cell in row.split("|")) for row in rows)
    return (
        "<table><tbody>"
        + "".join(f"<tr>{row}</tr>" for row in cells)
        + "</tbody></table>"
    )


def test_price_must_match_entire_paragraph(spark):
    html = """<H1> Fizzo <b>&amp;</b> Co </H1><h1>Other</h1><p>was €9.00</p><p>€4.1</p><p>€4.155</p>
        <p> &euro;4.15 </p><p>€1.00</p><p>£2.08/LITRE</p><p>+ 25C Deposit each</p>"""
    pages = [*map(detail_page, (html, "", None)), detail_page(html, http_status=404)]
    facts_df = details.extract_detail_facts(make_input_df(spark, "detail_pages", pages))
    actual = collect_tuples(
        facts_df, "title", "shelf_price", "printed_unit_price", "deposit"
    )
    assert actual == [("Fizzo & Co", 4.15, 2.08, 0.25), (None,) * 4]


def test_sugar_values_use_headers_from_same_table(spark):
    cases = {
        table("|Per 250 ML|per 100ml|Per 50ml", "Sugars:|18 G|7,2g|1g"): (
            7.2,
            250,
            18.0,
        ),
        table("|Per 100ml|Per 330ml", "sugars|&lt;0.5g|trace", "sugars|1g|1g"): (
            None,
            330,
            None,
        ),
        table("|Per 100ml|Per 330ml", "x|sugars|1g", "sugars|3g"): (3.0, 330, None),
        table("|Per 100ml") + table("|Per 200ml", "sugars|3g|4g"): (None, 200, 3.0),
        table("|Per 100ml|Per 330ml", "Salt|1g|1g"): (None, None, None),
    }
    facts_df = details.extract_detail_facts(
        make_input_df(spark, "detail_pages", map(detail_page, cases))
    )
    actual = collect_tuples(
        facts_df, "sugar_g_per_100ml", "serving_ml", "sugar_g_per_serving"
    )
    assert actual == list(cases.values())


def test_parses_large_pages_with_unclosed_tags_in_single_task(spark):
    filler = "word " * 19 + "x."
    facts_html = "<h1>T</h1>" + table("|Per 100ml", "Sugars|7g")
    unclosed_fragments = [
        f"<div>{f'<p>{filler}' * 4900}",
        f"<table>{f'<tr><td>{filler}' * 4700}</table>",
    ]
    pages = [
        detail_page(f"{facts_html}{fragment}<p> €4.15 ")
        for fragment in unclosed_fragments * 10
    ]
    facts_df = details.extract_detail_facts(
        make_input_df(spark, "detail_pages", pages).coalesce(1)
    )
    assert (
        collect_tuples(facts_df, "title", "shelf_price", "sugar_g_per_100ml")
        == [("T", 4.15, 7.0)] * 20
    )


def test_extracts_offers_and_validity_dates(spark):
    texts = [
        " 2&nbsp;FOR <b>£6</b>\n From 01/06/2026 until 01/06/2026",
        "0 for €1.5 from 30/02/2026 until 31/05/2026",
        "from 01/05/2026 until 31/05/2026",
    ]
    html = "<a href='/drinks'>x</a>" + "".join(
        f"<a href='/promotions/1'>{t}</a>" for t in texts
    )
    offers_df = details.extract_detail_offers(
        make_input_df(spark, "detail_pages", [detail_page(html)])
    )
    assert [row[1:] for row in collect_tuples(offers_df)] == [
        (0, "2 FOR £6 From 01/06/2026 until 01/06/2026", 2, 6.0, day(1), day(1), True),
        (1, texts[1], 0, 1.5, None, day(0), None),
        (2, texts[2], None, None, day(-30), day(0), False),
    ]


def test_facts_and_offers_from_stored_pages_match_tree_parser(spark, medium_dir):
    pages = read_rows(medium_dir, "detail_pages")
    assert_rows_equal(
        pricing.extract_detail_facts(spark, medium_dir),
        brute_force.parse_product_facts(pages),
    )
    assert_rows_equal(
        pricing.extract_detail_offers(spark, medium_dir),
        brute_force.parse_offers(pages),
    )


def test_enriches_history_with_facts_as_of_scrape_time(spark, rough_dir):
    history, pages = (
        read_rows(rough_dir, name) for name in ("price_history", "detail_pages")
    )
    expected = brute_force.checkout_prices(history, pages)
    assert_rows_equal(history_plans.attach_detail_facts(spark, rough_dir), expected)


def test_enrichment_handles_timestamp_ties_existing_values_and_skew(
    spark, as_on_a_cluster
):
    rng = random.Random(9)

    def make_random_join_keys() -> dict:
        product_id = rng.choice(["busy", "busy", str(rng.randrange(30))])
        return {
            "product_id": product_id,
            "scraped_at": at(rng.randrange(40), rng.randrange(3)),
        }

    html_samples = [None, "", *(f"<p>+ {cents}c deposit</p>" for cents in range(1, 9))]
    pages = [
        detail_page(rng.choice(html_samples), **make_random_join_keys())
        for _ in range(150)
    ]
    history = [
        make_observation(price=rng.choice([None, 1.1]), **make_random_join_keys())
        | {
            "deposit": rng.choice([None, None, 0.5]),
            "status": rng.choice(["OK", "OK", "-"]),
        }
        for _ in range(600)
    ]
    facts_df = details.extract_detail_facts(make_input_df(spark, "detail_pages", pages))
    enriched_df = details.attach_detail_facts(
        make_input_df(spark, "price_history", history), facts_df
    )
    assert_rows_equal(
        details.compute_checkout_prices(enriched_df),
        brute_force.checkout_prices(history, pages),
    )
    failed_df = enriched_df.where("status != 'OK'").drop("detail_id")
    assert_rows_equal(failed_df, [row for row in history if row["status"] != "OK"])


def test_sugar_class_is_validated_against_latest_declared_content(spark):
    class_by_sku = {
        "1": "full",
        "2": "full",
        "3": "zero",
        "4": "diet",
        "5": None,
        "6": "zero",
    }
    history = [
        make_observation(sku, sugar_class=label) for sku, label in class_by_sku.items()
    ]
    sugar_values = [
        ("1", 1, "9g"),
        ("1", 2, "0g"),
        ("1", 3, "trace"),
        ("2", 1, "5g"),
        ("3", 1, "5g"),
    ]
    sugar_values += [("4", 1, "4,9g"), ("5", 1, "9g"), ("7", 1, "9g")]
    pages = [
        detail_page(
            table("|Per 100ml", f"Sugars|{grams}"), sku, scraped_at=at(day_number)
        )
        for sku, day_number, grams in sugar_values
    ]
    facts_df = details.extract_detail_facts(make_input_df(spark, "detail_pages", pages))
    conflicts_df = details.sugar_class_conflicts(
        make_input_df(spark, "price_history", history * 2), facts_df
    )
    assert sorted(collect_tuples(conflicts_df, "product_id", "sugar_g_per_100ml")) == [
        ("1", 0),
        ("3", 5),
    ]
