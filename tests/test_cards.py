"""Tests for extracting product cards from HTML and parsing their text. Malformed HTML is synthetic."""

import random
from dataclasses import replace

import pytest

from shelfspark.functions.titles import DEFAULT_RULES, KeywordRule
from shelfspark.operators import cards
from shelfspark.plans import cards as card_plans
from tests import brute_force
from tests.building import make_card, card_markup, make_input_df, page, read_rows
from tests.comparing import assert_rows_equal, collect_tuples

CARD_OPEN_TAG = '<div data-testid="ProductCardWrapper-1">'
TITLE_OPEN_TAG = '<p aria-hidden="true">'

# Card text, followed by the expected name, pack label and price.
TEXT_CASES = [
    ("Fizzo (2 L), € 3.35 was €4.00", "Fizzo (2 L)", "2 L", 3.35),
    (" Fizzo (2 L) €3.35 ", " Fizzo (2 L) €3.35 ", "2 L", 3.35),
    ("Fizzo (1,5 L), €\xa02.50", "Fizzo (1", None, 2.5),
    ("\xa0Fizzo () ( 2 L )\t, €6", "Fizzo () ( 2 L )", "2 L", None),
    ("Fizzo ( ), €1,299.00", "Fizzo ( )", "", None),
    ("Fizzo, €3.459", "Fizzo", None, 3.45),
    ("Fizzo, £3.35, €  3.35, €٣.٣٥", "Fizzo", None, None),
    (",€0.00", "", None, 0.0),
    ("", "", None, None),
]
# Name, followed by the expected sugar class, variant, container, flavour flag and caffeine-free flag.
TAG_CASES = [
    ("", "full", "Original", "PET", False, False),
    ("FIZZO ZERO DIET", "zero", "Zero Sugar", "PET", False, False),
    ("Diet Fizzo Decaf", "diet", "Diet Coke", "PET", False, True),
    ("Fizzo Zero Vanilla Cherry", "zero", "Cherry", "PET", True, False),
    ("Fizzo Vanilla Glass Caffeine-Free", "full", "Vanilla", "Glass", True, True),
    ("Fizzo No Sugar", "zero", "Original", "PET", False, False),
    ("Fizzo No\xa0Sugar", "full", "Original", "PET", False, False),
    ("Fizzo Delight Mexican Glass", "diet", "Original", "Can", False, False),
]
# Card text, followed by the expected pack count, total litres and price per litre.
VOLUME_CASES = [
    ("Fizzo (2 L), €4.15", 1, 2.0, 2.08),
    ("Fizzo (2 L), €4.25", 1, 2.0, 2.12),
    ("Fizzo (2 L), €3.45", 1, 2.0, 1.73),
    ("Fizzo 12\xa0Pack (330 ml), €12.00", 12, 3.96, 3.03),
    ("Fizzo 4 Pack TwinPack (2 L), €6.00", 2, 4.0, 1.5),
    ("Fizzo 4pack (250 ML), €5.00", 4, 1.0, 5.0),
    ("Fizzo 2 Litre, €4.15", 1, None, None),
    ("Fizzo 2 Lé 3l_ .5l, €4.00", 1, 0.5, 8.0),
    ("Fizzo 2.L, €4.00", 1, 2.0, 2.0),
    ("Fizzo (6 x 330ml), €6.60", 1, 0.33, 20.0),
    ("Fizzo 12-Pack (33 cl), €9.00", 1, None, None),
    ("Fizzo 99999999999 Pack (1 L), €2.00", 1, 1.0, 2.0),
    ("Fizzo 0 Pack (1 L), €2.00", 0, 0.0, None),
    ("Fizzo (0.01 ml), €2.00", 1, 0.0, None),
    ("Fizzo (0 ml), €2.00", 1, None, None),
    ("Fizzo (1 L), €0.00", 1, 1.0, None),
    ("Fizzo (1.2.3 L) 1 L, €2.00", 1, None, None),
]
# HTML, followed by the expected SKU, text, brand, promotion and URL of each card.
MARKUP_CASES = [
    (None, []),
    ("<h1>No results", []),
    (CARD_OPEN_TAG, [("1", "", None, None, None)]),
    (
        f"{CARD_OPEN_TAG}{TITLE_OPEN_TAG}Fizzo <b> Zero</b>,&nbsp;&euro;&#51;&nbsp;",
        [("1", "FizzoZero,\xa0€3")],
    ),
    (f"{CARD_OPEN_TAG}<div>{TITLE_OPEN_TAG}a < b</div>c", [("1", "a < b")]),
    (
        f"{CARD_OPEN_TAG}{TITLE_OPEN_TAG}a </i> b<br>c<!-- d --><script>'</p>e'</script>f</p>g",
        [("1", "abcf")],
    ),
    (f"{CARD_OPEN_TAG}{TITLE_OPEN_TAG}cut off</", [("1", "cut off")]),
    (
        f'{CARD_OPEN_TAG}{TITLE_OPEN_TAG}cut off<a href="/p',
        [("1", "cut off", None, None, None)],
    ),
    (
        f"<!-- {CARD_OPEN_TAG} --><SCRIPT>w('{CARD_OPEN_TAG}')</SCRIPT><!-- {CARD_OPEN_TAG}",
        [],
    ),
    (
        "<LI DATA-TESTID=ProductCardWrapper-0&amp;7><P ARIA-HIDDEN='true'>x</p>y",
        [("0&7", "x")],
    ),
    (
        f'{CARD_OPEN_TAG}<p aria-hidden="false">ad</p><i aria-hidden="true">x</i>',
        [("1", "")],
    ),
    (f'<img data-testid="ProductCardWrapper-1">{TITLE_OPEN_TAG}x', [("1", "")]),
    (f'<i data-testid="ProductCardWrapper-1"/>{TITLE_OPEN_TAG}x', [("1", "")]),
    (
        f'{CARD_OPEN_TAG}<a name="x"><img alt="a > b"><a href>',
        [("1", "", None, None, "")],
    ),
    (
        f"{CARD_OPEN_TAG}<a href=/p/1/>{TITLE_OPEN_TAG}x</a>y",
        [("1", "x", None, None, "/p/1/")],
    ),
    (
        f'{CARD_OPEN_TAG}<b data-testid="promotionBadge-1" title=""> 2 for 1',
        [("1", "", None, "2 for 1")],
    ),
    (
        f'{CARD_OPEN_TAG}<b data-testid="promotionBadge-" title=" &lt; ">x',
        [("1", "", None, " < ")],
    ),
    (
        f"{CARD_OPEN_TAG}{card_markup('2', 'in')}{TITLE_OPEN_TAG}out",
        [("1", "in", "Fizzo"), ("2", "in", "Fizzo")],
    ),
    (f"{CARD_OPEN_TAG}</div>{TITLE_OPEN_TAG}x", [("1", "")]),
]


def parse_card_texts(spark, texts):
    cards_df = make_input_df(
        spark, "product_cards", [make_card(raw_text=text) for text in texts]
    )
    return cards.with_volume(
        cards.with_tags(cards.with_name_and_pack(cards.with_price(cards_df)))
    )


@pytest.mark.parametrize(
    "cases, columns",
    [
        (TEXT_CASES, "name pack base_price"),
        (TAG_CASES, "sugar_class variant container is_flavoured is_caffeine_free"),
        (VOLUME_CASES, "pack_count total_litres unit_price"),
    ],
)
def test_parses_attributes_from_card_text(spark, cases, columns):
    parsed_df = parse_card_texts(spark, [case[0] for case in cases])
    assert collect_tuples(parsed_df, "raw_text", *columns.split()) == cases


def test_parses_attributes_at_end_of_long_text(spark):
    parsed_df = parse_card_texts(
        spark, ["1" * 200_000 + " " * 200_000 + "Zero 6 Pack (500 ml), €3.00"]
    )
    assert collect_tuples(parsed_df, "sugar_class", "pack", "unit_price") == [
        ("zero", "500 ml", 1.0)
    ]


def test_keyword_rules_can_be_overridden(spark):
    rules = replace(
        DEFAULT_RULES, sugar_class=KeywordRule((("diet", ("lite",)),), "full")
    )
    names_df = spark.createDataFrame([("Fizzo Lite",)], "name string")
    assert collect_tuples(cards.with_tags(names_df, rules=rules), "sugar_class") == [
        ("diet",)
    ]


def test_extracts_cards_from_html(spark):
    pages = [
        page(html=html, query_idx=case_idx)
        for case_idx, (html, _) in enumerate(MARKUP_CASES)
    ]
    cards_df = cards.extract_cards(make_input_df(spark, "listing_pages", pages))
    actual = collect_tuples(
        cards_df, "query_idx", "sku", "raw_text", "brand", "promo", "url"
    )
    for case_idx, (html, expected) in enumerate(MARKUP_CASES):
        num_columns = max(map(len, expected), default=0)
        assert [
            row[1 : 1 + num_columns] for row in actual if row[0] == case_idx
        ] == expected, html


def test_skips_pages_with_failed_fetches(spark):
    failed_pages = [
        page("A", http_status=403),
        page("B", http_status=None),
        page("C", fetch_error=""),
    ]
    cards_df = cards.extract_cards(
        make_input_df(spark, "listing_pages", [*failed_pages, page("DD")])
    )
    assert collect_tuples(cards_df, "sku", "card_pos") == [("D", 0), ("D", 1)]


def test_extracts_card_after_pathological_html(spark):
    fragments = [
        "<div>" * 100_000,
        "<i>" * 50_000 + "</b>" * 50_000,
        "< " * 200_000,
        "<a " * 100_000,
    ]
    fragments += [
        f"{CARD_OPEN_TAG}{TITLE_OPEN_TAG}&#{'9' * 5_000};&#xD800;&#0;</div>",
        "<![endif]><?x ?><![ <![x",
    ]
    pages = [page(html=f"{html}>{card_markup('end')}") for html in fragments]
    cards_df = cards.extract_cards(make_input_df(spark, "listing_pages", pages)).where(
        "sku = 'end'"
    )
    assert cards_df.count() == len(fragments)


def test_cards_from_random_html_match_tree_parser(spark):
    fragments = [
        CARD_OPEN_TAG,
        TITLE_OPEN_TAG,
        *"<div> </div> </p> <b> </B> <br> </br> <i/> <a> </a>".split(),
    ]
    fragments += [
        "<a href='/x'>",
        " one ",
        "&amp;two\xa0",
        "<!-- c -->",
        "<script><p></script>",
    ]
    fragments += [
        '<b data-testid="ProductCardAQABrand">',
        "<div data-testid=promotionBadge-1>",
    ]
    rng = random.Random(5)
    pages = [page(html="".join(rng.choices(fragments, k=40))) for _ in range(500)]
    cards_df = cards.extract_cards(make_input_df(spark, "listing_pages", pages))
    assert_rows_equal(cards_df, brute_force.parse_cards(pages))


def test_cards_from_stored_pages_match_tree_parser(spark, medium_dir):
    expected = brute_force.parse_cards(read_rows(medium_dir, "listing_pages"))
    assert_rows_equal(card_plans.extract_cards(spark, medium_dir), expected)
