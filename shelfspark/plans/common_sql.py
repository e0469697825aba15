"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour readability over speed and share no logic with the Spark code.
"""

from shelfspark.sources.schemas import HISTORY_SCHEMA

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
PRODUCT_KEY_SQL = "retailer, product_id"
FORMAT_KEY_SQL = "pack, container, pack_count"
HISTORY_COLUMNS = ", ".join(HISTORY_SCHEMA.names)
NEWEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in HISTORY_SCHEMA.names)


def utc_day(timestamp: str = "scraped_at") -> str:
    """Build SQL for the UTC date of a timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def iso_text(timestamp: str) -> str:
    """Build SQL that formats a timestamp as an ISO 8601 UTC string with second precision."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S+00:00')"


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_text(text: str) -> str:
    """Build SQL that lowercases and trims text and collapses whitespace to single spaces."""
    return f"regexp_replace({strip_whitespace(f'lower({text})')}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def to_cents(price: str) -> str:
    """Build SQL that converts a price to integer cents."""
    return f"round({price} * 100)::HUGEINT"


def round_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that divides two integers and rounds half away from zero."""
    scale = 10**digits
    scaled_abs = f"(2 * {scale} * abs({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(sign({numerator}) * ({scaled_abs}))::DOUBLE / {scale}"


def newest(source_sql: str, keys: str = PRODUCT_KEY_SQL) -> str:
    """Build SQL that selects the latest history row per key."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST})"
    return f"SELECT * FROM ({source_sql}) QUALIFY {row_number} = 1"


OBSERVATIONS = f"""
SELECT *, {utc_day()} AS date, date_trunc('week', {utc_day()})::DATE AS week
FROM price_history WHERE status = 'OK'
"""
CURRENT_SNAPSHOT = newest(OBSERVATIONS)
COMPARABLE_OBSERVATIONS = (
    f"{OBSERVATIONS} AND unit_price IS NOT NULL AND NOT is_flavoured"
)


def daily_prices_sql(history_table: str = "price_history") -> str:
    """Build SQL for the daily closing shelf price of each product."""
    return f"""
    SELECT {PRODUCT_KEY_SQL}, {utc_day()} AS date,
           first(base_price ORDER BY scraped_at DESC, base_price DESC) AS base_price
    FROM {history_table} WHERE status = 'OK' AND base_price > 0 GROUP BY ALL
    """
