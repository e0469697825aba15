"""Extract text fields from HTML pages.

Spark has no built-in function that handles unclosed tags, so this step runs in Python on Arrow
batches. It only locates elements. Prices, sizes and dates are parsed with native expressions.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfspark.functions.columns import ColumnOrName
from shelfspark.functions.text import WHITE_SPACE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The data-testid values for a card and its fields, and the URL path that identifies an offer link.
CARD_MARKER = "ProductCardWrapper-"
BRAND_MARKER = "ProductCardAQABrand"
PROMOTION_MARKER = "promotionBadge-"
OFFER_PATH = "/promotions/"

# Product page patterns for the shelf price, price per litre, deposit and serving size header.
_AMOUNT = r"[€£]([0-9]+\.[0-9]{2})"
SHELF_PRICE_PATTERN = _AMOUNT
UNIT_PRICE_PATTERN = rf"(?i){_AMOUNT}/litre"
DEPOSIT_PATTERN = rf"(?i)\+ (?:{_AMOUNT}|([0-9]+)c) deposit"
PORTION_PATTERN = r"(?i)per 0*([0-9]{1,9}) ?ml"

# Parses a search page's HTML into cards, each a tuple matching the CARD schema.
CardParser = Callable[[str], list[tuple]]
CARD = "card_pos: int, sku: string, raw_text: string, brand: string, promo: string, url: string"

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+"""
# Captures complete tags only. Skips scripts, styles, comments, declarations and truncated tags.
_MARKUP = re.compile(
    rf"""<(?:
        (?i:script)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?i:script)\s*>|\Z)
      | (?i:style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?i:style)\s*>|\Z)
      | (/[a-zA-Z][^>]*+|[a-zA-Z]{_ATTRIBUTES})>
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
      | [a-zA-Z].*
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_WHITESPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")
_SUGARS = re.compile("(?=sugars)", re.ASCII | re.IGNORECASE)
_LONG_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    ``unescape`` raises on numeric entities with thousands of digits, so they are truncated to
    eight digits, which is already outside the Unicode range.
    """
    return unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class _Tag(NamedTuple):
    """A parsed tag. Start tags set ``name``, end tags ``closes``, and skipped markup neither."""

    name: str
    attributes: dict[str, str]
    has_content: bool
    closes: str


def _parse_tag(source: str | None) -> _Tag:
    if source is None:
        return _Tag("", {}, False, "")
    match = _NAME.match(source)
    name = match[1].lower()
    if source[0] == "/":
        return _Tag("", {}, False, name)
    pairs = _ATTRIBUTE.findall(source, match.end())
    attributes = {key.lower(): _decode_entities(a or b or c) for key, a, b, c in pairs}
    return _Tag(name, attributes, "/" not in attributes and name not in VOID_TAGS, "")


class _Page:
    """An HTML page as a flat list of tags. Elements are identified by their start tag's index."""

    def __init__(self, html: str, parse_tag: Callable[[str | None], _Tag]):
        tokens = _MARKUP.split(html)
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.texts = tokens[2::2]
        # An unclosed element ends with its parent or the page. Unmatched end tags are ignored.
        self.ends = ends = [len(self.tags)] * len(self.tags)
        open_tags: list[tuple[str, int]] = []
        depth: dict[str, int] = {}
        for idx, (name, _, has_content, closes) in enumerate(self.tags):
            if has_content:
                open_tags.append((name, idx))
                depth[name] = depth.get(name, 0) + 1
            elif depth.get(closes):
                while name != closes:
                    name, start = open_tags.pop()
                    ends[start] = idx
                    depth[name] -= 1
            else:
                ends[idx] = idx

    def named(self, *names: str) -> list[int]:
        return [idx for idx, tag in enumerate(self.tags) if tag.name in names]

    def first_inside(self, parent: int, elements: list[int]) -> int | None:
        """Return the first of ``elements`` nested in ``parent``, or None. The index is never 0."""
        idx = bisect_right(elements, parent)
        return (
            elements[idx]
            if idx < len(elements) and elements[idx] < self.ends[parent]
            else None
        )

    def attribute(self, element: int, name: str) -> str:
        return self.tags[element].attributes.get(name, "")

    def text(self, element: int) -> str:
        """Return the element's text without leading or trailing whitespace."""
        return "".join(
            map(_decode_entities, self.texts[element : self.ends[element]])
        ).strip(WHITE_SPACE)

    def tight_text(self, element: int) -> str:
        """Strip each of the element's text nodes and join them without a separator."""
        nodes = self.texts[element : self.ends[element]]
        return "".join([_decode_entities(node).strip(WHITE_SPACE) for node in nodes])


class _PageText:
    """A page's text as a single string, with each element's stripped text addressed by offsets.

    An unclosed element contains everything after it, so copying text per element would be
    quadratic.
    """

    def __init__(self, page: _Page):
        nodes = list(map(_decode_entities, page.texts))
        self.whole, self._ends = "".join(nodes), page.ends
        self._offsets = list(accumulate(map(len, nodes), initial=0))
        self._blanks = [
            offset
            for match in _WHITESPACE_RUN.finditer(self.whole)
            for offset in match.span()
        ]

    def span(self, element: int) -> tuple[int, int]:
        start = self._offsets[element]
        end = self._offsets[self._ends[element]]
        if (boundary_idx := bisect_right(self._blanks, start)) % 2:
            start = self._blanks[boundary_idx]
        if (boundary_idx := bisect_left(self._blanks, end)) % 2:
            end = self._blanks[boundary_idx - 1]
        return start, max(start, end)

    def of(self, element: int) -> str:
        return self.whole[slice(*self.span(element))]

    def matches(
        self, elements: Iterable[int], pattern: str, full_match: bool = True
    ) -> Iterator[re.Match | None]:
        """Yield a match or None per element, matching either its full text or a prefix."""
        compiled = re.compile(pattern, re.ASCII)
        match_at = cache(lambda start: compiled.match(self.whole, start))
        for start, end in map(self.span, elements):
            match = match_at(start)
            is_valid = match and (
                match.end() == end if full_match else match.end() <= end
            )
            yield match if is_valid else None


def _extract_cards(page: _Page) -> list[tuple]:
    cards = []
    titles = []
    brands = []
    badges = []
    links = []
    for idx, (name, attributes, _, _) in enumerate(page.tags):
        if not attributes:
            continue
        if marker := attributes.get("data-testid"):
            if marker.startswith(CARD_MARKER):
                cards.append(idx)
            elif marker == BRAND_MARKER:
                brands.append(idx)
            elif marker.startswith(PROMOTION_MARKER):
                badges.append(idx)
        if name == "p" and attributes.get("aria-hidden") == "true":
            titles.append(idx)
        elif name == "a" and "href" in attributes:
            links.append(idx)

    def extract_fields(position: int, card: int) -> tuple:
        parts = [
            page.first_inside(card, elements)
            for elements in (titles, brands, badges, links)
        ]
        title, brand, badge, link = parts
        return (
            position,
            page.attribute(card, "data-testid").replace(CARD_MARKER, ""),
            page.tight_text(title) if title else "",
            brand and page.tight_text(brand),
            badge and (page.attribute(badge, "title") or page.tight_text(badge)),
            link and page.attribute(link, "href"),
        )

    return [extract_fields(position, card) for position, card in enumerate(cards)]


def _extract_table_rows(page: _Page) -> list[tuple[int, list[int]]]:
    """Return an (enclosing table, cells) pair for each table row, in document order."""
    rows, tables, current_row = [], [], {}
    for idx in page.named("table", "tr", "td", "th"):
        while tables and page.ends[tables[-1]] <= idx:
            tables.pop()
        if page.tags[idx].name == "table":
            tables.append(idx)
        elif tables and page.tags[idx].name == "tr":
            current_row[tables[-1]] = cells = []
            rows.append((tables[-1], cells))
        elif tables and tables[-1] in current_row:
            current_row[tables[-1]].append(idx)
    return rows


def _extract_sugar_cells(page: _Page, text: _PageText) -> tuple:
    """Return the sugar text per 100 ml, the first other serving size in ml, and its sugar text."""
    sugar_offsets = [match.start() for match in _SUGARS.finditer(text.whole)]

    def mentions_sugars(cell: int) -> bool:
        start, end = text.span(cell)
        return bisect_left(sugar_offsets, start) < bisect_right(
            sugar_offsets, end - len("sugars")
        )

    rows = _extract_table_rows(page)
    table, cells = next(
        (row for row in rows if row[1] and mentions_sugars(row[1][0])), (None, [])
    )
    headers = next((row for parent_table, row in rows if parent_table == table), [])
    portions = [
        match and int(match[1]) for match in text.matches(headers, PORTION_PATTERN)
    ]
    serving_ml = next((ml for ml in portions if ml not in (None, 100)), None)

    def get_cell_text(ml: int | None) -> str | None:
        has_cell = ml is not None and ml in portions[: len(cells)]
        return text.of(cells[portions.index(ml)]) if has_cell else None

    return get_cell_text(100), serving_ml, get_cell_text(serving_ml)


def _extract_product_fields(page: _Page) -> tuple:
    text = _PageText(page)
    paragraphs = page.named("p")

    def find_first(pattern: str, full_match: bool = True) -> str | None:
        return next(
            (m[0] for m in text.matches(paragraphs, pattern, full_match) if m), None
        )

    return (
        next(map(text.of, page.named("h1")), None),
        find_first(SHELF_PRICE_PATTERN),
        find_first(UNIT_PRICE_PATTERN),
        find_first(DEPOSIT_PATTERN, full_match=False),
        *_extract_sugar_cells(page, text),
    )


def _extract_offer_links(page: _Page) -> list[str]:
    return [
        page.text(idx)
        for idx in page.named("a")
        if OFFER_PATH in page.attribute(idx, "href")
    ]


def _apply_parser_udf(
    html: ColumnOrName, extractor: Callable[[_Page], object], ddl: str
) -> Column:
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def read_markup(pages: pa.Array) -> pa.Array:
        parse = _make_html_parser(extractor)
        return pa.array([parse(page.as_py() or "") for page in pages], arrow_type)

    return arrow_udf(read_markup, result_type)(make_valid_utf8(html))


def _make_html_parser(extractor: Callable[[_Page], object]) -> Callable[[str], object]:
    # Cache parsed tags: pages are generated from templates, so most tags repeat within a batch.
    parse_tag = cache(_parse_tag)
    return lambda html: extractor(_Page(html, parse_tag))


def parse_cards(html: str) -> list[tuple]:
    """Parse a search page's cards. Custom parsers can build on this default `CardParser`."""
    return _extract_cards(_Page(html, _parse_tag))


def extract_page_cards(html: ColumnOrName, parser: CardParser | None = None) -> Column:
    """Extract a search page's ``cards`` in document order, including nested cards.

    If the parser raises, ``cards`` is empty and ``parse_error`` holds the exception's class name.
    """
    result_type = DataType.fromDDL(
        f"struct<cards: array<struct<{CARD}>>, parse_error: string>"
    )
    arrow_type = to_arrow_type(result_type)

    def read_markup(pages: pa.Array) -> pa.Array:
        parse = parser or _make_html_parser(_extract_cards)

        def try_parse(page: pa.Scalar) -> tuple:
            try:
                return list(parse(page.as_py())) if page.is_valid else [], None
            except Exception as error:
                return [], type(error).__name__

        return pa.array(map(try_parse, pages), arrow_type)

    return arrow_udf(read_markup, result_type)(html)


def extract_product_fields(html: ColumnOrName) -> Column:
    """Extract the raw title, price, deposit and sugar content text from a product page."""
    fields_ddl = (
        "title: string, shelf_price: string, unit_price: string, deposit: string,"
        " sugar_per_100ml: string, serving_ml: int, sugar_per_serving: string"
    )
    return _apply_parser_udf(html, _extract_product_fields, f"struct<{fields_ddl}>")


def extract_offer_links(html: ColumnOrName) -> Column:
    """Extract the text of each promotion link on a product page, in document order."""
    return _apply_parser_udf(html, _extract_offer_links, "array<string>")
