"""Expected output for landed pages, using a tree parser for the HTML and DuckDB for the rest."""

from functools import cache

from shelfspark.plans.cards_sql import (
    CARDS_WITHIN_PAGE_CAP,
    FAILURE_ROWS,
    OBSERVATION_COLUMNS,
)
from tests.brute_force import parse_cards
from tests.building import make_arrow_table, read_rows
from tests.comparing import arrow_to_records, run_sql, fetch_sql_records


@cache
def run_records(data_dir: str) -> list[dict]:
    """Return the expected records for all runs in ``data_dir``, with query_idx, page_id and card_pos."""
    pages = read_rows(data_dir, "listing_pages")
    pages.sort(key=lambda page: (page["query_idx"], page["page_id"]))
    cards = list(
        parse_cards(page | {"page_no": page_no} for page_no, page in enumerate(pages))
    )
    product_cards = [
        card | {"card_id": n, "query_idx": card["page_no"]}
        for n, card in enumerate(cards)
    ]
    accepted = run_sql(
        f"SELECT card_id, {OBSERVATION_COLUMNS} FROM ({CARDS_WITHIN_PAGE_CAP})",
        data_dir,
        product_cards=make_arrow_table("product_cards", product_cards),
    )
    failures = [
        row | {"card_pos": -1} for row in fetch_sql_records(FAILURE_ROWS, data_dir)
    ]
    return [
        cards[row["card_id"]] | row for row in arrow_to_records(accepted)
    ] + failures
