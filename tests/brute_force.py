"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from html.parser import HTMLParser
from operator import itemgetter

from shelfspark.functions.markup import (
    BRAND_MARKER,
    CARD_MARKER,
    PROMOTION_MARKER,
    VOID_TAGS,
)


def group_by(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def texts(self) -> Iterator[str]:
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                yield from child.texts()

    def below(self, *tags: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.tag in tags or not tags:
                    yield child
                yield from child.below(*tags)

    @property
    def marker(self) -> str:
        return self.attributes.get("data-testid", "")

    @property
    def text(self) -> str:
        return "".join(self.texts()).strip()

    @property
    def tight_text(self) -> str:
        return "".join(text.strip() for text in self.texts())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        self.handle_comment("")
        if any(node.tag == tag for node in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.path[-1].children.append(Node("", {}))

    def handle_data(self, data):
        children = self.path[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _first(values: Iterable, default=None):
    return next(iter(values), default)


def is_good(page: dict) -> bool:
    return page["http_status"] == 200 and page["fetch_error"] is None


def parse_cards(pages: Iterable[dict]) -> Iterator[dict]:
    """Yield each product card from successfully fetched pages, with its page's columns."""
    for page in filter(is_good, pages):
        nodes = [
            node
            for node in parse_html(page["html"]).below()
            if node.marker.startswith(CARD_MARKER)
        ]
        for position, node in enumerate(nodes):
            titles = (
                p for p in node.below("p") if p.attributes.get("aria-hidden") == "true"
            )
            badges = (
                element
                for element in node.below()
                if element.marker.startswith(PROMOTION_MARKER)
            )
            links = (link.attributes for link in node.below("a"))
            yield page | {
                "card_pos": position,
                "sku": node.marker.removeprefix(CARD_MARKER),
                "raw_text": _first((title.tight_text for title in titles), ""),
                "brand": _first(
                    p.tight_text for p in node.below() if p.marker == BRAND_MARKER
                ),
                "promo": _first(
                    b.attributes.get("title") or b.tight_text for b in badges
                ),
                "url": _first(link["href"] for link in links if "href" in link),
            }


def _extract_number(
    pattern: str, texts: Iterable[str], matcher: Callable = re.fullmatch
) -> float | None:
    match = _first(
        filter(None, (matcher(pattern, text, re.IGNORECASE) for text in texts))
    )
    if match is None:
        return None
    return float(match[1].replace(",", ".")) if match[1] else int(match[2]) / 100


def _parse_sugar_by_portion(root: Node) -> dict[int, float | None]:
    for table in root.below("table"):
        rows = [
            [cell.text for cell in row.below("td", "th")] for row in table.below("tr")
        ]
        for row in rows:
            if row and "sugars" in row[0].lower():
                sugar_by_portion = {}
                for column, heading in enumerate(rows[0]):
                    if (
                        portion_ml := _extract_number(r"per (\d+) ?ml", [heading])
                    ) is not None:
                        grams = _extract_number(
                            r"(\d+(?:[.,]\d+)?) ?g", row[column : column + 1]
                        )
                        sugar_by_portion.setdefault(int(portion_ml), grams)
                return sugar_by_portion
    return {}


def _filter_successful_pages(pages: Iterable[dict]) -> Iterator[dict]:
    return (
        page
        for page in pages
        if page["http_status"] == 200 and page["html"] is not None
    )


def parse_product_facts(pages: Iterable[dict]) -> Iterator[dict]:
    price_pattern = r"[€£](\d+\.\d\d)"
    for page in _filter_successful_pages(pages):
        root = parse_html(page["html"])
        paragraphs = [node.text for node in root.below("p")]
        sugar_by_portion = _parse_sugar_by_portion(root)
        serving_ml = _first(
            portion_ml for portion_ml in sugar_by_portion if portion_ml != 100
        )
        yield page | {
            "title": _first(node.text for node in root.below("h1")),
            "shelf_price": _extract_number(price_pattern, paragraphs),
            "printed_unit_price": _extract_number(f"{price_pattern}/litre", paragraphs),
            "deposit": _extract_number(
                rf"\+ (?:{price_pattern}|(\d+)c) deposit", paragraphs, re.match
            ),
            "sugar_g_per_100ml": sugar_by_portion.get(100),
            "serving_ml": serving_ml,
            "sugar_g_per_serving": sugar_by_portion.get(serving_ml),
        }


def _parse_date(text: str) -> date | None:
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def parse_offers(pages: Iterable[dict]) -> Iterator[dict]:
    for page in _filter_successful_pages(pages):
        links = parse_html(page["html"]).below("a")
        links = [
            link for link in links if "/promotions/" in link.attributes.get("href", "")
        ]
        for offer_no, link in enumerate(links):
            text = " ".join(link.text.split())
            multibuy_match = re.search(r"(\d+) for [€£](\d+(?:\.\d+)?)", text.lower())
            dates_match = re.search(
                r"from (\d\d/\d\d/\d{4}) until (\d\d/\d\d/\d{4})", text.lower()
            )
            start, end = (
                map(_parse_date, dates_match.groups()) if dates_match else (None, None)
            )
            yield {
                "detail_id": page["detail_id"],
                "offer_no": offer_no,
                "offer_text": text,
                "quantity": multibuy_match and int(multibuy_match[1]),
                "total_price": multibuy_match and float(multibuy_match[2]),
                "valid_from": start,
                "valid_until": end,
                "is_active": start
                and end
                and start <= page["scraped_at"].date() <= end,
            }


def filter_observations(history: Iterable[dict]) -> list[dict]:
    return [row for row in history if row["status"] == "OK"]


def checkout_prices(history: Iterable[dict], pages: Iterable[dict]) -> Iterator[dict]:
    facts_by_product = group_by(parse_product_facts(pages), "retailer", "product_id")
    for row in filter_observations(history):
        product_pages = facts_by_product[row["retailer"], row["product_id"]]
        as_of_pages = [
            page for page in product_pages if page["scraped_at"] <= row["scraped_at"]
        ]
        page = max(as_of_pages, key=itemgetter("scraped_at", "detail_id"), default={})
        null_columns = [
            name for name in ("deposit", "sugar_g_per_serving") if row[name] is None
        ]
        row = row | {name: page.get(name) for name in [*null_columns, "detail_id"]}
        price = row["base_price"]
        yield row | {
            "checkout_price": None if price is None else price + (row["deposit"] or 0)
        }


def match_prices(history: Iterable[dict], pages: Iterable[dict]) -> Iterator[dict]:
    listings_by_product = group_by(
        filter_observations(history), "retailer", "product_id"
    )
    for page in parse_product_facts(pages):
        listings = listings_by_product[page["retailer"], page["product_id"]]
        for listed_at, price in set(
            map(itemgetter("scraped_at", "base_price"), listings)
        ):
            is_recent = (
                timedelta(0) <= page["scraped_at"] - listed_at <= timedelta(hours=2)
            )
            if is_recent and None not in (price, page["shelf_price"]):
                yield page | {
                    "listed_at": listed_at,
                    "listed_price": price,
                    "detail_price": page["shelf_price"],
                    "is_mismatch": price != page["shelf_price"],
                }


def within_page_cap(pages: Iterable[Iterable[str]], cap: int) -> list[tuple[int, str]]:
    """Return the page number and SKU of each card accepted under the page cap in one run."""
    accepted, seen_skus = [], []
    for page_no, skus in enumerate(pages):
        new_skus = [sku for sku in dict.fromkeys(skus) if sku not in seen_skus]
        accepted += [(page_no, sku) for sku in new_skus[:cap]]
        seen_skus += new_skus[: cap + 1]
    return accepted


def greedy_set_cover(search_hits: Iterable[dict]) -> Iterator[dict]:
    for (retailer,), rows in group_by(search_hits, "retailer").items():
        skus_by_query = {
            idx: {r["sku"] for r in hits}
            for (idx,), hits in group_by(rows, "query_idx").items()
        }
        covered = set()
        for pick_no in range(1, len(skus_by_query) + 1):
            best_idx = max(
                sorted(skus_by_query), key=lambda idx: len(skus_by_query[idx] - covered)
            )
            if new_skus := skus_by_query[best_idx] - covered:
                covered |= new_skus
                counts = {
                    "pick_no": pick_no,
                    "new_skus": len(new_skus),
                    "covered_skus": len(covered),
                }
                yield {"retailer": retailer, "query_idx": best_idx} | counts


def normalize_title(title: str | None) -> str:
    return "".join(
        c for c in (title or "").lower() if c.isalpha() or c in "0123456789."
    )


def components(edges: Iterable[tuple]) -> list[set]:
    groups: list[set] = []
    for vertices in map(set, edges):
        overlapping = [group for group in groups if group & vertices]
        groups = [group for group in groups if not group & vertices] + [
            vertices.union(*overlapping)
        ]
    return groups


def find_identity_groups(history: Iterable[dict]) -> Iterator[dict]:
    products_by_key = defaultdict(set)
    for row in filter_observations(history):
        product = (row["retailer"], row["product_id"])
        url = row["source_url"]
        products_by_key["itself", product].add(product)
        if key := normalize_title(row["title"]):
            products_by_key["title", key].add(product)
        if url and "?" not in url:
            products_by_key["link", row["retailer"], url].add(product)
    for group in components(products_by_key.values()):
        for retailer, product_id in group:
            yield {
                "retailer": retailer,
                "product_id": product_id,
                "group_retailer": min(group)[0],
                "group_product_id": min(group)[1],
                "group_size": len(group),
                "group_retailers": len({member[0] for member in group}),
            }


def compute_title_similarities(
    history: Iterable[dict],
) -> dict[tuple[str, str], dict[str, float]]:
    """Map each (brand, title key) to its trigram Jaccard similarity with the brand's other keys."""
    trigrams_by_brand = defaultdict(dict)
    for brand, title in set(
        map(itemgetter("brand", "title"), filter_observations(history))
    ):
        if brand not in (None, "Unknown") and len(key := normalize_title(title)) >= 3:
            trigrams_by_brand[brand.lower()][key] = {
                key[i : i + 3] for i in range(len(key) - 2)
            }
    return {
        (brand, key): {
            k: len(left & right) / len(left | right)
            for k, right in trigrams.items()
            if k != key
        }
        for brand, trigrams in trigrams_by_brand.items()
        for key, left in trigrams.items()
    }


def assign_price_tiers(cents: list[int]) -> dict[int, tuple[int, int, int]]:
    """Map each price in cents to its k-medians tier, tier centre and tier size."""
    cents = sorted(cents)
    centres = [cents[(len(cents) * sixths + 5) // 6 - 1] for sixths in (1, 3, 5)]
    while True:
        centres.sort()
        assignments = {
            p: min(range(3), key=lambda tier: abs(p - centres[tier]))
            for p in set(cents)
        }
        clusters = [[p for p in cents if assignments[p] == tier] for tier in range(3)]
        new_centres = [
            cluster[(len(cluster) - 1) // 2] if cluster else c
            for cluster, c in zip(clusters, centres)
        ]
        if new_centres == centres:
            return {
                p: (t + 1, centres[t], len(clusters[t])) for p, t in assignments.items()
            }
        centres = new_centres
