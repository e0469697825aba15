"""Builders for small input tables. All retailers, brands and pages in the tests are fictional."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark.sources.schemas import INPUT_SCHEMAS, RECORD_SCHEMA
from shelfspark.sources.tables import table_path
from tests.comparing import arrow_to_records

_ids = count(1)

NON_NULLABLE_COLUMNS = {
    "listing_pages": set(INPUT_SCHEMAS["listing_pages"].names[:8]),
    "product_cards": set(INPUT_SCHEMAS["product_cards"].names[:9]),
    "price_history": {"scraped_at", "retailer", "product_id", "status", "run_id"},
    "detail_pages": {"detail_id", "retailer", "product_id", "scraped_at"},
    "title_labels": {"label_id", "title", "labelled_at"},
    "match_labels": {"pair_id", "title_a", "title_b", "labelled_at"},
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 June 2026."""
    return date(2026, 6, 1) + timedelta(days=number - 1)


def at(number: int, hours: float = 8) -> datetime:
    """Return the UTC timestamp for a day number and hour offset."""
    return datetime(2026, 6, 1, tzinfo=UTC) + timedelta(days=number - 1, hours=hours)


def make_observation(
    product_id: str = "1", number: int = 1, price: float | None = 2.0, **values
) -> dict:
    """Build a price history row for a one-litre bottle on day ``number``."""
    return {
        "scraped_at": at(number),
        "retailer": "a",
        "market": "IE",
        "currency": "EUR",
        "product_id": product_id,
        "brand": "Fizzo",
        "variant": "Original",
        "sugar_class": "full",
        "pack": "1 L",
        "container": "PET",
        "title": "Fizzo Bottle (1 L)",
        "base_price": price,
        "unit_price": price,
        "unit_price_basis": "litre",
        "clubcard_price_text": None,
        "deposit": None,
        "sugar_g_per_serving": None,
        "source_url": f"/p/{product_id}",
        "status": "OK",
        "pack_count": 1,
        "total_litres": 1.0,
        "is_flavoured": False,
        "run_id": str(day(number)),
    } | values


def delivery(row: dict, **values) -> dict:
    """Wrap a price history row as an incoming record with a JSON payload."""
    fields = {name: row[name] for name in RECORD_SCHEMA.names}
    payload = json.dumps(fields | {"scraped_at": row["scraped_at"].isoformat()})
    envelope = {"record_id": next(_ids), "run_id": row["run_id"], "received_at": at(20)}
    return envelope | {"payload": payload} | values


def make_retailer(code: str = "a", cap: int = 60, **values) -> dict:
    """Build a retailer catalog row."""
    return {
        "retailer": code,
        "rsid": "007",
        "search_url": "https://shop.example/{rsid}?q={query}",
        "currency": "EUR",
        "market": "IE",
        "max_skus_per_run": cap,
        "delay_min_seconds": 3,
        "delay_max_seconds": 7,
    } | values


def make_card(sku: str = "A", query_idx: int = 0, card_pos: int = 0, **values) -> dict:
    """Build an archived product card row."""
    return {
        "card_id": next(_ids),
        "retailer": "a",
        "run_id": "r",
        "query_idx": query_idx,
        "card_pos": card_pos,
        "page_url": "https://shop.example/?q=fizzo",
        "scraped_at": at(1),
        "sku": sku,
        "raw_text": "Fizzo Bottle (1 L), €2.00",
        "brand": "Fizzo",
    } | values


def card_markup(
    sku: str, text: str = "Fizzo Bottle (1 L), €2.00", brand: str = "Fizzo"
) -> str:
    """Render the HTML for one product card."""
    return (
        f'<div data-testid="ProductCardWrapper-{sku}"><p aria-hidden="true">{escape(text)}</p>'
        f'<span data-testid="ProductCardAQABrand">{brand}</span></div>'
    )


def page(
    skus: Iterable[str] = "", query_idx: int = 0, number: int = 1, **values
) -> dict:
    """Build a landed search page row with one product card per SKU."""
    return {
        "page_id": next(_ids),
        "retailer": "a",
        "run_id": str(day(number)),
        "query_idx": query_idx,
        "query": "fizzo",
        "page_url": "https://shop.example/?q=fizzo",
        "scraped_at": at(number),
        "landed_at": at(number),
        "http_status": 200,
        "fetch_error": None,
        "html": "".join(map(card_markup, skus)),
    } | values


def detail_page(html: str | None, product_id: str = "1", **values) -> dict:
    """Build a product detail page row."""
    keys = {"detail_id": next(_ids), "retailer": "a", "product_id": product_id}
    return keys | {"scraped_at": at(1), "http_status": 200, "html": html} | values


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing values are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return arrow_to_records(pq.read_table(table_path(folder, name)))


def make_dirty_tables(folder: str) -> dict[str, list[dict]]:
    """Load the input tables and inject nulls, duplicates, timestamp ties and one hot product key."""
    rng = random.Random(7)
    tables = {name: read_rows(folder, name) for name in INPUT_SCHEMAS}
    history = tables["price_history"]
    for row in rng.sample(history, len(history) // 8):
        observation_key = {
            key: row[key] for key in ("retailer", "product_id", "scraped_at")
        }
        history.append(rng.choice(history) | observation_key)
    hot_key = {key: history[0][key] for key in ("retailer", "product_id")}
    history += [row | hot_key for row in rng.sample(history, len(history) // 2)]
    for name, required in NON_NULLABLE_COLUMNS.items():
        for row in tables[name]:
            row |= {
                key: None for key in row if key not in required and rng.random() < 0.03
            }
    for name in ("price_history", "incoming_records", "allowed_brands"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 10)
        rng.shuffle(tables[name])
    return tables
