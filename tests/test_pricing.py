"""Test edge cases for promotions, price changes and data collection checks."""

from shelfspark.operators import (
    catalog,
    collection,
    competition,
    price_moves,
    promotions,
)
from shelfspark.plans import monitoring
from tests import brute_force
from tests.building import (
    at,
    card_markup,
    day,
    make_input_df,
    make_observation,
    page,
    read_rows,
    make_retailer,
)
from tests.comparing import assert_rows_equal, collect_tuples

# Each case is (promotion text, kind, promo price, discount depth) for a base price of 4.00.
OFFER_CASES = [
    ("ANY 3\xa0FOR  €10", "multibuy", 3.3333, 0.1667),
    ("Half price, only €1, save €1, save 5% or 12 for £24.6", "multibuy", 2.05, 0.4875),
    ("0 for €5 or save 5%", "multibuy", None, None),
    ("16 for €0.5", "multibuy", 0.0313, 0.9922),
    ("99999999999999999999 for €5", "multibuy", 0.0, 1.0),
    ("Only €1, save €1, save 150%", "percent", -2.0, 1.5),
    ("Only €1, save €4.00005", "amount", -0.0001, 1.0),
    ("Half price: only £5.", "fixed", 5.0, -0.25),
    ("HALF\nPRICE", "half", 2.0, 0.5),
    ("Save 12.5%, 3 for 2, only € 1", "other", None, None),
    (" ", "other", None, None),
]


def make_price_series_df(spark, *prices, **overrides):
    rows = [
        make_observation("1", n, p, **overrides)
        for n, p in enumerate(prices, 1)
        if p is not None
    ]
    return make_input_df(spark, "price_history", rows)


def test_promo_depth_parses_promotion_text(spark):
    rows = [
        make_observation(text, price=4.0, clubcard_price_text=text)
        for text, *_ in OFFER_CASES
    ]
    promo_df = promotions.promo_depth(make_input_df(spark, "price_history", rows))
    assert sorted(
        collect_tuples(promo_df, "product_id", "kind", "promo_price", "depth")
    ) == sorted(OFFER_CASES)


def test_missing_day_does_not_end_promo_episode(spark):
    promo_texts = {1: "Deal", 3: "Other deal", 4: "", 35: "Deal"}
    rows = [
        make_observation("1", n, 2.0 + n, clubcard_price_text=text)
        for n, text in promo_texts.items()
    ]
    history_df = make_input_df(
        spark, "price_history", [*rows, make_observation("1", 5, 20.0)]
    )
    assert sorted(
        row[2:] for row in collect_tuples(promotions.promo_episodes(history_df))
    ) == [
        (day(1), day(3), 2, None, False),
        (day(35), day(35), 1, 32, True),
    ]
    assert sorted(
        row[2:] for row in collect_tuples(promotions.promo_prior_price(history_df))
    ) == [
        (day(1), 3.0, 0, None, None, None),
        (day(35), 37.0, 1, 20.0, True, 85.0),
    ]


def test_daily_price_uses_latest_valid_price_with_highest_as_tiebreaker(spark):
    intraday_prices = [
        (9, 7.0),
        (23.9, 2.0),
        (23.9, 2.5),
        (23.95, 0.0),
        (23.95, None),
        (24, 2.5),
    ]
    rows = [
        make_observation(price=price, scraped_at=at(1, hour))
        for hour, price in intraday_prices
    ]
    panel_df = price_moves.daily_price_panel(
        make_input_df(spark, "price_history", rows)
    )
    assert sorted(row[2:] for row in collect_tuples(panel_df)) == [
        (day(n), 2.5, 0, 2.5) for n in (1, 2)
    ]


def test_price_exactly_at_outlier_threshold_is_not_flagged(spark):
    history_df = make_price_series_df(spark, 1.1, 1.1, 3.3, 1.1, 3.31, 1.1, 0.37, 0.36)
    assert sorted(
        collect_tuples(price_moves.price_outliers(history_df), "base_price")
    ) == [(0.36,), (3.31,)]


def test_price_index_ignores_unmatched_products(spark):
    history_df = make_price_series_df(spark, 1.0, 2.0, None, 8.0).union(
        make_input_df(
            spark,
            "price_history",
            [make_observation("2", 2, 50.0), make_observation("2", 3, 25.0)],
        )
    )
    index = price_moves.price_index(history_df)
    index = sorted(collect_tuples(index, "date", "matched_products", "price_index"))
    assert [(n, round(level)) for _, n, level in index] == [
        (0, 100),
        (1, 200),
        (1, 100),
        (0, 100),
    ]


def test_price_followers_counts_only_first_price_cut_within_week(spark):
    leader_df = make_price_series_df(spark, 1.0, 0.97, retailer="a")
    follower_df = make_price_series_df(spark, 2.0, 1.9, None, 1.8, 1.7, retailer="b")
    late_follower_df = make_price_series_df(spark, 2.0, *[None] * 8, 1.0, retailer="c")
    pairs_df = competition.price_followers(
        leader_df.union(follower_df).union(late_follower_df)
    )
    assert sorted(collect_tuples(pairs_df)) == [
        ("IE", "a", "b", 1, 2.0, 1),
        ("IE", "b", "c", 2, 5.5, 3),
    ]


def test_url_placeholders_are_not_expanded_recursively(spark):
    retailer = make_retailer(
        rsid="{query}", search_url="/{rsid}/{x}?q={query}&r={query}"
    )
    terms = [
        {"retailer": code, "query_idx": 0, "query": "é  {rsid}+$1&\\"} for code in "ab"
    ]
    urls_df = catalog.search_targets(
        make_input_df(spark, "search_terms", terms),
        make_input_df(spark, "retailers", [retailer]),
    )
    encoded_term = "é%20%20{rsid}+$1&\\"
    assert collect_tuples(urls_df, "page_url") == [
        (f"/{{query}}/{{x}}?q={encoded_term}&r={encoded_term}",)
    ]


def test_pacing_audit_measures_intervals_between_distinct_requests(spark):
    requests = [(0, 58), (0, 58), (1, 58), (2, 60.5), (3, 63.5), (4, 658)]
    pages = [
        page(query_idx=idx, scraped_at=at(1, second / 3600)) for idx, second in requests
    ]
    audit_df = collection.request_pacing_audit(
        make_input_df(spark, "listing_pages", [*pages, page(run_id="again")]),
        make_input_df(spark, "retailers"),
    )
    assert sorted(row[2:] for row in collect_tuples(audit_df)) == [
        (1, 0, None, None, 2),
        (5, 2, 0, 150, 2),
    ]


def test_yield_exactly_at_drift_threshold_is_not_flagged(spark):
    pages = [page("ABCD", number=1), page("AB", number=2), page("A", number=3)]
    pages += [
        page(number=3, html=card_markup("B", "sold out")),
        page(number=3, html=None),
    ]
    drift_rows = sorted(
        collect_tuples(
            collection.markup_drift(make_input_df(spark, "listing_pages", pages))
        )
    )
    assert [row[2:] for row in drift_rows] == [
        (1, 0, 4, 4, None, False),
        (1, 0, 2, 2, 4.0, False),
        (3, 1, 2, 1, 2.0, True),
    ]


def test_markup_drift_counts_every_page_and_card(spark, rough_dir):
    pages = filter(brute_force.is_good, read_rows(rough_dir, "listing_pages"))
    expected = []
    for run_pages in brute_force.group_by(pages, "retailer", "run_id").values():
        card_counts = [len(list(brute_force.parse_cards([page]))) for page in run_pages]
        counts = {
            "good_pages": len(run_pages),
            "empty_pages": card_counts.count(0),
            "cards": sum(card_counts),
        }
        expected.append(run_pages[0] | counts)
    drift_df = monitoring.markup_drift(spark, rough_dir)
    assert_rows_equal(drift_df.select("retailer", "run_id", *counts), expected)
