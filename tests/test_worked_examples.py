"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import pytest

from shelfspark.plans.registry import discover_queries
from tests.building import at, day, make_observation, page, make_retailer, write_tables
from tests.comparing import assert_rows_equal

QUERIES = discover_queries()
FAILED_FETCH = {"status": "HTTP_403"}
ONE_LITRE_FORMAT = ("1 L", "PET", 1)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query over the given tables, and compare all its columns with the expected rows."""

    def run_and_compare(name: str, expected: list[tuple], history=(), **tables) -> None:
        actual_df = QUERIES[name](
            spark, write_tables(tmp_path / name, price_history=history, **tables)
        )
        assert_rows_equal(
            actual_df,
            [dict(zip(actual_df.columns, row, strict=True)) for row in expected],
        )

    return run_and_compare


def make_zero_sugar_observation(
    product_id: str, number: int, price: float | None, **overrides
) -> dict:
    return make_observation(product_id, number, price, sugar_class="zero", **overrides)


def make_offer_fields(text: str | None) -> dict:
    return {"clubcard_price_text": text}


def test_format_class_means(check):
    history = [
        make_observation("1", 1, 1.0),
        make_observation("1", 2, None),
        make_observation("1", 3, **FAILED_FETCH),
    ]
    history += [
        make_observation("2", 1, 2.0),
        make_observation("2", 1, 2.5),
        make_observation("2", 1, 2.5),
    ]
    history += [
        make_zero_sugar_observation("3", 1, 0.0),
        make_zero_sugar_observation("4", 1, 7.0, is_flavoured=None),
    ]
    history += [make_observation("5", sugar_class="diet", pack="1L")]
    history += [
        make_zero_sugar_observation("6", 1, 1.0, pack=None),
        make_zero_sugar_observation("6", 1, 2.0, pack=None, retailer="b"),
    ]
    expected = [
        (*ONE_LITRE_FORMAT, 2, 1, 1.75, 0.0),
        ("1L", "PET", 1, 0, 0, None, None),
    ]
    check("format_class_means", [*expected, (None, "PET", 1, 0, 2, None, 1.5)], history)


def test_spread_ranking(check):
    def make_sugar_pair(
        full_sugar_price: float, zero_sugar_price: float, **pack_fields
    ) -> list[dict]:
        return [
            make_observation(f"f{pack_fields}", 1, full_sugar_price, **pack_fields),
            make_zero_sugar_observation(
                f"z{pack_fields}", 1, zero_sugar_price, **pack_fields
            ),
        ]

    history = make_sugar_pair(
        2.2, 2, pack="330 ml", container="Can", pack_count=12
    ) + make_sugar_pair(1.1, 1, pack=None)
    history += (
        make_sugar_pair(3.3, 3)
        + make_sugar_pair(1, 0, pack="2 L")
        + make_sugar_pair(0.6, 1, pack="3 L")
    )
    expected = [
        (1, *ONE_LITRE_FORMAT, "1 L PET", 10.0, True, 0.25),
        (2, None, "PET", 1, "null PET", 10.0, True, 0.25),
        (3, "330 ml", "Can", 12, "12× 330 ml Can", 10.0, True, 0.25),
        (4, "2 L", "PET", 1, "2 L PET", None, False, 0.0),
        (5, "3 L", "PET", 1, "3 L PET", -40.0, False, 1.0),
    ]
    check("spread_ranking", expected, history)
    check(
        "spread_ranking",
        [(1, *ONE_LITRE_FORMAT, "1 L PET", 0.1, True, 0.1)],
        make_sugar_pair(20.01, 20),
    )


def test_pack_labels(check):
    history = [
        make_observation("1", 1, pack_count=6),
        make_observation("1", 2, pack_count=1),
    ]
    history += [
        make_observation("2", pack_count=2, container="Can", variant="Zero Sugar")
    ]
    history += [make_observation("3", pack_count=None, pack=None)]
    expected = [
        ("a", "1", "1 L PET", "Original 1 L"),
        ("a", "2", "2× 1 L Can", "Zero Sugar 2×1 L"),
    ]
    check("pack_labels", [*expected, ("a", "3", "null PET", "Original null")], history)


def test_spread_by_retailer(check):
    history = [
        make_observation("1", 1, 1.0),
        make_observation("2", 1, 1.01, brand="FIZZO"),
        make_zero_sugar_observation("3", 1, 1),
    ]
    history += [
        make_zero_sugar_observation("4", 1, 5.0, brand="Fizzo "),
        make_zero_sugar_observation("5", 1, 5.0, currency="GBP"),
    ]
    history += [
        row | {"retailer": "b", "brand": None}
        for row in (make_observation(), make_zero_sugar_observation("2", 1, 0))
    ]
    expected = [("a", "EUR", "fizzo", *ONE_LITRE_FORMAT, 2, 1, 1.01, 1.0, 0.01, 0.5)]
    expected += [("b", "EUR", None, *ONE_LITRE_FORMAT, 1, 1, 2.0, 0.0, 2.0, None)]
    check("spread_by_retailer", expected, history)


def test_promo_adjusted_spread(check):
    history = [
        make_observation("1", 1, 4, **make_offer_fields("Half price")),
        make_observation("2", **make_offer_fields("Save €2")),
    ]
    history += [
        make_zero_sugar_observation("3", 1, 2.0, **make_offer_fields("2 for €3")),
        make_zero_sugar_observation("4", 1, 2.0, **make_offer_fields("Only €2.50")),
    ]
    history += [
        make_observation("5", sugar_class="diet", **make_offer_fields("Half price"))
    ]
    check(
        "promo_adjusted_spread",
        [(*ONE_LITRE_FORMAT, 2, 50.0, 2.0, 1.75, 14.3)],
        history,
    )


def test_price_matched_packs(check):
    history = [
        make_observation("1", n, price)
        for n, price in {1: 2, 2: 2, 3: 2.5, 4: 1, 5: 2}.items()
    ]
    history += [make_zero_sugar_observation("2", n, 2.0) for n in (1, 2, 3, 4, 6)] + [
        make_zero_sugar_observation("3", 1, 9.0)
    ]
    history += [
        make_observation("1", 2, 0.5, scraped_at=at(2, 1)),
        make_observation("9", pack="2 L"),
    ]
    check(
        "price_matched_packs",
        [("a", "fizzo", *ONE_LITRE_FORMAT, 4, 2, 1, 1, day(2))],
        history,
    )


def test_levy_pass_through(check):
    sugar_pair = [
        make_observation("1", 5, 2.3),
        make_zero_sugar_observation("2", 9, 2.0),
    ]
    history = [
        row | {"retailer": retailer} for retailer in "abcd" for row in sugar_pair
    ]
    retailers = [
        make_retailer("a"),
        make_retailer("b", market="free"),
        make_retailer("c", market="later"),
    ]
    rates = [
        ("IE", 1, 0.1),
        ("IE", 5, 0.2),
        ("IE", 6, 0.9),
        ("free", 1, 0.0),
        ("later", 6, 0.3),
    ]
    rates = [
        {"market": m, "valid_from": day(n), "rate_per_litre": r} for m, n, r in rates
    ]
    levy_by_retailer = {
        "a": ("IE", 0.2, 1.5),
        "b": ("free", 0.0, None),
        "c": ("later", None, None),
    }
    expected = [
        (
            retailer,
            "EUR",
            "fizzo",
            *ONE_LITRE_FORMAT,
            market,
            day(5),
            0.3,
            rate,
            pass_through,
        )
        for retailer, (market, rate, pass_through) in (
            levy_by_retailer | {"d": (None,) * 3}
        ).items()
    ]
    check("levy_pass_through", expected, history, retailers=retailers, levy_rates=rates)


def test_history_quality_audit(check):
    history = [make_observation("1")] * 3 + [
        make_observation("1", brand=None, **FAILED_FETCH)
    ]
    history += [
        make_observation("2", 1, 1.1, unit_price=1.11),
        make_observation("3", unit_price=2.02),
    ]
    history += [
        make_observation("4", 1, None, source_url=""),
        make_observation("5", 1, 0.0, total_litres=0),
    ]
    history += [make_observation("6", market=None, total_litres=None)]
    failure_counts = {
        "missing_field": 1,
        "no_source": 1,
        "zero_price": 1,
        "no_volume": 2,
    }
    failure_counts |= {"unit_mismatch": 1, "catalog_mismatch": 1, "repeated_key": 2}
    expected = [
        ("a", "not_ok", 9, 1),
        *(("a", name, 8, count) for name, count in failure_counts.items()),
    ]
    check("history_quality_audit", expected, history, retailers=[make_retailer()])


def test_stale_products(check):
    history = [
        make_observation("new", 10),
        make_observation("six", 4),
        make_observation("seven", 3),
    ]
    history += [
        make_observation("seven", 20, **FAILED_FETCH),
        make_observation("own", 1, retailer="b"),
    ]
    check("stale_products", [("a", "seven", day(3), 7)], history)


def test_promo_frequency(check):
    texts = [(1, None), (2, "Deal"), (2, "deal"), (2, ""), (3, ""), (5, " "), (5, " ")]
    history = [
        make_observation("1", day_num, None, **make_offer_fields(text))
        for day_num, text in texts
    ]
    history += [
        make_observation("2"),
        make_observation("2", 2, **make_offer_fields("Deal"), **FAILED_FETCH),
    ]
    expected = [
        ("a", "1", 4, 2, 0.5, 3, day(2), day(5)),
        ("a", "2", 1, 0, 0.0, 0, None, None),
    ]
    check("promo_frequency", expected, history)


def test_frequent_promotions(check):
    texts = (
        ["2 for €3"] * 290
        + [" 2\xa0FOR  €3"] * 6
        + ["Edge"] * 3
        + ["Rare", " ", "", None]
    )
    history = [make_observation(**make_offer_fields(text)) for text in texts]
    history += [
        make_observation(market=None, **make_offer_fields("Rare")),
        make_observation(**make_offer_fields("Edge"), **FAILED_FETCH),
    ]
    expected = [
        ("IE", "2 for €3", 296, 300),
        ("IE", "edge", 3, 300),
        (None, "rare", 1, 1),
    ]
    check("frequent_promotions", expected, history)


def test_price_changes(check):
    prices = [(1, 2.0), (3, 2.0), (4, 0.0), (5, None), (7, 1.0), (7, 2.5), (9, 2.0)]
    history = [make_observation("1", *day_and_price) for day_and_price in prices] + [
        make_observation("2", 9, 7.0)
    ]
    history += [make_observation("1", 3, 9.0, scraped_at=at(3, 0))]
    expected = [("a", "1", day(7), day(3), 2.0, 2.5, 25.0, 6)]
    check(
        "price_changes",
        [*expected, ("a", "1", day(9), day(7), 2.5, 2.0, -20.0, 2)],
        history,
    )


def test_shrinking_packs(check):
    daily_listings = [
        ("A", 2.0, 1.0),
        ("B", 0.0, 9.0),
        ("B", 1.5, 1.2),
        ("B", 1.0, 2.0),
        ("C", 0.5, 2.0),
    ]
    history = [
        make_observation(
            "1", day_num, title=title, total_litres=litres, unit_price=price
        )
        for day_num, (title, litres, price) in enumerate(daily_listings, 1)
    ]
    check(
        "shrinking_packs",
        [("a", "1", day(3), "A", "B", 2.0, 1.5, 1.0, 1.2, 25.0)],
        history * 2,
    )


def test_pack_size_inversions(check):
    packs = {"10": (1.0, 2.0), "9": (0.5, 2.0), "big": (2.0, 2.5), "twin": (2.0, 1.0)}
    history = [
        make_observation(sku, 1, price, total_litres=litres)
        for sku, (litres, price) in packs.items()
    ]
    history += [
        make_zero_sugar_observation("z", 1, 0.1, total_litres=0.1),
        make_observation("free", 1, 0.0, total_litres=0.1),
    ]
    history += [
        make_observation(str(n), 1, n, total_litres=n, brand="Unknown") for n in (1, 2)
    ]
    check(
        "pack_size_inversions", [("a", "big", 2.0, 2.5, "10", 1.0, 2.0, 25.0)], history
    )


def test_multipack_savings(check):
    history = [
        make_observation("1", brand="FIZZO"),
        make_observation("2", 1, 3.0),
        make_observation("3", 1, 0.0),
    ]
    history += [
        make_observation("4", 1, 1.5, pack_count=4),
        make_observation("5", 1, 2.5, pack_count=2),
    ]
    history += [
        make_observation("6", pack_count=6, pack="1L"),
        make_observation("7", 1, 0.5, pack_count=0),
    ]
    expected = [("a", "4", 4, 1.5, 2.0, 25.0), ("a", "5", 2, 2.5, 2.0, -25.0)]
    check("multipack_savings", expected, history)


def test_assortment_changes(check):
    skus_by_day = {1: "AB", 7: "BC", 8: "AD", 29: "BD"}
    history = [
        make_observation(sku, day_num, None)
        for day_num, skus in skus_by_day.items()
        for sku in skus
    ]
    history += [make_observation("E", 15, **FAILED_FETCH)]
    expected = [
        ("a", day(1), 3, 3, 0, 0),
        ("a", day(8), 2, 1, 0, 2),
        ("a", day(29), 2, 0, 1, 1),
    ]
    check("assortment_changes", expected, history)


def test_price_cube(check):
    history = [
        make_observation("1", 1, 1.0, **make_offer_fields("Deal")),
        make_observation("1", 7, 2.0, **make_offer_fields("")),
    ]
    history += [
        make_observation("1", 1, None, retailer="b", sugar_class=None),
        make_observation(**FAILED_FETCH),
    ]
    metrics_a = (2, 1, 1, 1.5, 1.0, 2.0)
    metrics_b = (1, 1, 0, None, None, None)
    cells = [
        (0, "a", "full", metrics_a),
        (1, "a", None, metrics_a),
        (2, None, "full", metrics_a),
    ]
    cells += [
        (0, "b", None, metrics_b),
        (1, "b", None, metrics_b),
        (2, None, None, metrics_b),
    ]
    cells += [(3, None, None, (3, 2, 1, 1.5, 1.0, 2.0))]
    expected = [
        ("EUR", grouping_id + week_grouping_bit, week, retailer, sugar_class, *metrics)
        for grouping_id, retailer, sugar_class, metrics in cells
        for week_grouping_bit, week in ((0, day(1)), (4, None))
    ]
    check("price_cube", expected, history)


def make_search_terms(retailer: str, *queries: str) -> list[dict]:
    return [
        {"retailer": retailer, "query_idx": idx, "query": query}
        for idx, query in enumerate(queries)
    ]


def test_validate_catalog(check):
    retailers = [
        make_retailer("clean"),
        make_retailer("a"),
        make_retailer("b", search_url="https://shop.example/{q}"),
    ]
    search_terms = (
        make_search_terms("clean", "x")
        + make_search_terms("a", "x y", " X\xa0 Y", "x y", "xy")
        + make_search_terms("c", "x", "x")
    )
    brands = [
        {"retailer": retailer, "brand": brand}
        for retailer, brand in (("a", "Fi zzo"), *[("c", "Fizzo\xa0")] * 2)
    ]
    expected = [
        ("a", "repeated_term", 2),
        ("b", "no_query_slot", 1),
        ("b", "no_terms", 1),
    ]
    expected += [("c", "unknown_retailer", 4), ("c", "repeated_term", 1)]
    expected += [("c", "untrimmed_brand", 2)]
    check(
        "validate_catalog",
        expected,
        retailers=retailers,
        search_terms=search_terms,
        allowed_brands=brands,
    )


def test_catalog_coverage(check):
    pages = [
        page("", 0, http_status=500),
        page("", 0, html=None),
        page("", 1, fetch_error="Reset"),
    ]
    pages += [
        page("", 2, http_status=None),
        page("", 9),
        page("", 9),
        page(retailer="b"),
    ]
    expected = [
        ("a", str(day(1)), 4, 1, 2, 1, 1, 2),
        ("b", str(day(1)), 0, 0, 0, 0, 1, 0),
    ]
    check(
        "catalog_coverage",
        expected,
        listing_pages=pages,
        search_terms=make_search_terms("a", *"wxyz"),
    )


def test_fetch_outages(check):
    statuses = [(1, 200), (1, 403), (2, 403), (2, None), (5, 403), (6, 500), (6, 200)]
    pages = [page(number=day_num, http_status=status) for day_num, status in statuses]
    pages += [page(number=7, fetch_error="Timeout"), page(number=3, retailer="b")]
    expected = [("a", str(day(2)), str(day(5)), at(2), 2, 3, 2, at(6))]
    expected += [("a", str(day(7)), str(day(7)), at(7), 1, 1, 0, None)]
    check("fetch_outages", expected, listing_pages=pages)


def test_cross_retailer_comparison(check):
    history = [
        make_observation("1", 1, 1.0),
        make_observation("1", 2, 2.0),
        make_observation("2", 1, 3.0),
    ]
    history += [make_observation(retailer="b", brand="FIZZO", market="FI")]
    history += [
        make_observation("1", 1, 2.5, retailer="c"),
        make_observation("1", 1, 0.0, retailer="d"),
    ]
    history += [make_observation(retailer="e", currency="GBP")]
    history += [
        make_observation("9", retailer=retailer, pack="Unknown") for retailer in "ab"
    ]
    ranks = [
        ("a", 2.0, 3, 1, 2.0, 0.0),
        ("b", 2.0, 3, 1, 2.0, 0.0),
        ("c", 2.5, 3, 3, 2.0, 25.0),
    ]
    expected = [
        ("EUR", "fizzo", "Original", "full", *ONE_LITRE_FORMAT, *rank) for rank in ranks
    ]
    check("cross_retailer_comparison", expected, history)


def test_range_gaps(check):
    history = [
        make_observation("own", 10, retailer=retailer, total_litres=litres)
        for litres, retailer in enumerate("abcd", 2)
    ]
    history += [
        make_observation("1", 10, 0.0),
        make_observation("1", 4, 1.5, retailer="b", brand="FIZZO"),
    ]
    history += [
        make_observation("1", 3, 0.5, retailer="c"),
        make_observation(retailer="e", brand="Pop"),
    ]
    pack_key = ("IE", "EUR", "fizzo", "Original", "full", "PET", 1, 1.0)
    expected = [
        (*pack_key, "c", 2, 4, 50.0, 1.5, day(3)),
        (*pack_key, "d", 2, 4, 50.0, 1.5, None),
    ]
    check("range_gaps", expected, history)


def test_free_unit_promo_depth(check):
    parsed_offers = {
        "Any 3\xa0FOR 2!": ("n_for_m", 3, 2, 1.3333, 0.3333),
        "5 for 4 or buy 2 get 1 free": ("buy_get", 3, 2, 1.3333, 0.3333),
        "2 for 2.50, 32 for 1.": ("n_for_m", 32, 1, 0.0625, 0.9688),
        "2 for 2": ("n_for_m", 2, 2, None, None),
        "Buy 0 get 999999999 free": ("buy_get", 999_999_999, 0, None, None),
    }
    unmatched_offers = [
        "3 for 2,50",
        "3 for 2€",
        "x3 for 2",
        "1.3 for 2",
        "1234567890 for 2",
        "3 for 20%",
    ]
    unmatched_offers += ["3 for 2, half price", "", None]
    history = [
        make_observation(**make_offer_fields(text))
        for text in [*parsed_offers, *unmatched_offers]
    ]
    history += [make_observation(price=0.0, **make_offer_fields("3 for 2"))]
    expected = [
        ("a", "1", at(1), 2.0, *promo_fields) for promo_fields in parsed_offers.values()
    ]
    check("free_unit_promo_depth", expected, history)


def test_export_price_facts(check):
    search_url = "https://shop.example/007?q=x%20y"
    url_cases = {
        ("a", "/p/1"): ("https://shop.example/p/1", "shop.example", None),
        ("a", "/007?q=x%20y"): (search_url, "shop.example", "x y"),
        ("a", "//cdn.example/1"): ("//cdn.example/1", None, None),
        ("a", "HTTP://Other.Example#x"): (
            "HTTP://Other.Example#x",
            "other.example",
            None,
        ),
        ("a", None): (None, None, None),
        ("b", "/p/1"): ("/p/1", None, None),
        ("b", search_url): (search_url, "shop.example", None),
    }
    offer_cases = {(2.0, "Half price"): (True, 1.0), (0.0, "Only €1"): (True, None)}
    offer_cases |= {(2.0, None): (False, None), (2.0, ""): (False, None)}
    history, expected = [], []
    for (retailer, url), provenance in url_cases.items():
        for (price, text), promo_fields in offer_cases.items():
            history += [
                make_observation(
                    "1",
                    1,
                    price,
                    retailer=retailer,
                    source_url=url,
                    **make_offer_fields(text),
                )
            ]
            product = (
                at(1),
                retailer,
                str(day(1)),
                "IE",
                "EUR",
                "1",
                "Fizzo",
                "Original",
                "full",
            )
            expected += [
                (
                    *product,
                    *ONE_LITRE_FORMAT,
                    1.0,
                    False,
                    price,
                    price,
                    *promo_fields,
                    *provenance,
                )
            ]
    catalog = {
        "retailers": [make_retailer()],
        "search_terms": make_search_terms("a", "x y", "x%20y"),
    }
    check("export_price_facts", expected, history, **catalog)
