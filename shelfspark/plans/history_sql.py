"""DuckDB statements of the queries in ``history`` that need no HTML parser."""

from shelfspark.plans.cards_sql import (
    CARDS_WITHIN_PAGE_CAP,
    OBSERVATION_COLUMNS,
    with_derived_columns,
)
from shelfspark.plans.common_sql import (
    COMPARABLE_OBSERVATIONS,
    HISTORY_COLUMNS,
    OBSERVATIONS,
    PRODUCT_KEY_SQL,
    daily_prices_sql,
    iso_text,
    newest,
    utc_day,
)
from shelfspark.plans.reports_sql import (
    EXPORT_REPORT,
    LATEST_PRICES,
    SHELF_COLUMNS,
    trend,
)
from shelfspark.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    RECORD_SCHEMA,
    STRING,
)

SCAN_HISTORY = f"SELECT {HISTORY_COLUMNS} FROM price_history"
HISTORY_SIZE = "SELECT count(*) AS history_rows FROM price_history"
VALID_ROWS = f"SELECT {HISTORY_COLUMNS} FROM ({OBSERVATIONS})"
COMPARABLE_ROWS = f"SELECT {HISTORY_COLUMNS} FROM ({COMPARABLE_OBSERVATIONS})"

OBSERVATION_TIME = f"""
SELECT {PRODUCT_KEY_SQL}, scraped_at, {iso_text("scraped_at")} AS iso_time, {utc_day()} AS date,
       epoch({utc_day()})::BIGINT AS epoch_seconds
FROM price_history
"""

HISTORY_QUALITY_AUDIT = """
WITH verdicts AS (
    SELECT retailer, status = 'OK' AS ok, status != 'OK' AS not_ok,
           brand || variant || sugar_class || pack || container || title || base_price
               || pack_count || is_flavoured IS NULL AS missing_field,
           source_url IS NULL OR source_url = '' AS no_source,
           base_price = 0 AS zero_price,
           total_litres IS NULL OR total_litres = 0 AS no_volume,
           total_litres > 0 AND abs(unit_price::DECIMAL(20, 2) * total_litres::DECIMAL(14, 4)
               - base_price::DECIMAL(20, 2)) > 0.01 * total_litres::DECIMAL(14, 4) AS unit_mismatch,
           rsid IS NULL AS catalog_mismatch,
           row_number() OVER (PARTITION BY retailer, product_id, scraped_at, status) > 1
               AS repeated_key
    FROM price_history LEFT JOIN retailers USING (retailer, market, currency)
)
SELECT retailer, check_name, count(*) FILTER (ok OR check_name = 'not_ok') AS checked_rows,
       count(*) FILTER (failed AND (ok OR check_name = 'not_ok')) AS failed_rows
FROM verdicts UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (retailer, ok))))
GROUP BY retailer, check_name
"""

STALE_PRODUCTS = f"""
SELECT {PRODUCT_KEY_SQL}, max(date) AS last_seen,
       (max(max(date)) OVER (PARTITION BY retailer) - max(date))::INTEGER AS days_unseen
FROM ({OBSERVATIONS}) GROUP BY {PRODUCT_KEY_SQL} QUALIFY days_unseen >= 7
"""

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
# Per column type: its SQL name, the JSON types that it takes, and the strings that it takes.
_SUITABLE = {
    STRING: ("VARCHAR", "'BIGINT', 'UBIGINT'", "(?s).*"),
    DOUBLE: ("DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'", r"[+-]?\d+(\.\d+)?"),
    INT: ("INTEGER", "'BIGINT', 'UBIGINT'", r"[+-]?\d+"),
    BOOLEAN: ("BOOLEAN", "'BOOLEAN'", ""),
    TIMESTAMP: ("TIMESTAMPTZ", "''", _ISO_INSTANT),
}


def _json_field_sql(name: str) -> str:
    sql_type, json_types, strings = _SUITABLE[RECORD_SCHEMA[name].dataType]
    kind = f"json_type(body, '{name}')"
    text = f"json_extract_string(body, '{name}')"
    return f"""
    CASE WHEN {kind} IN ({json_types})
           OR {kind} = 'VARCHAR' AND regexp_full_match({text}, '{strings}')
         THEN try_cast({text} AS {sql_type}) END AS {name}
    """


_UNSUITABLE = " OR ".join(
    f"({name} IS NULL AND json_extract_string(body, '{name}') IS NOT NULL)"
    for name in RECORD_SCHEMA.names
)
_JUDGED = f"""
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM incoming_records
), members AS (
    SELECT *, {", ".join(map(_json_field_sql, RECORD_SCHEMA.names))} FROM bodies
)
SELECT record_id, run_id, received_at,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN unsuitable THEN 'bad_value'
            WHEN status IS DISTINCT FROM 'OK' THEN 'not_ok'
            WHEN scraped_at IS NULL OR retailer IS NULL OR product_id IS NULL THEN 'no_key'
            ELSE 'accepted' END AS verdict,
       {", ".join(f"if(unsuitable, NULL, {name}) AS {name}" for name in RECORD_SCHEMA.names)}
FROM (SELECT *, {_UNSUITABLE} AS unsuitable FROM members)
"""
CONFORM_RECORDS = f"SELECT * EXCLUDE (received_at) FROM ({_JUDGED})"
CONFORM_FACTS = f"SELECT {', '.join(RECORD_SCHEMA.names)} FROM ({_JUDGED}) WHERE verdict NOT LIKE 'bad%'"

_WITH_ACCEPTED = f"""
WITH judged AS MATERIALIZED ({_JUDGED}), accepted AS (
    SELECT * FROM judged WHERE verdict = 'accepted'
), grown AS MATERIALIZED (
    SELECT * FROM price_history UNION ALL BY NAME SELECT * FROM accepted
)
"""
_PRICE_SUM = "coalesce(sum(base_price::DECIMAL(24, 6)), 0)::DOUBLE AS price_sum"
GROWN_HISTORY = f"{_WITH_ACCEPTED} SELECT {HISTORY_COLUMNS} FROM grown"

INCREMENTAL_REPORT = f"""{_WITH_ACCEPTED}
SELECT * FROM (WITH price_history AS (SELECT * FROM grown) {EXPORT_REPORT})
"""

INGEST_RECORDS = f"""{_WITH_ACCEPTED}
SELECT retailer, run_id, count(*) - count(record_id) AS rows_before,
       count(record_id) AS rows_added, count(*) AS rows_after, {_PRICE_SUM},
       (SELECT count(*) FROM grown) AS history_rows
FROM grown GROUP BY retailer, run_id
"""

REPLAY_RUNS = f"""{_WITH_ACCEPTED}, stored AS (
    SELECT retailer, run_id, count(*) AS size, {_PRICE_SUM} FROM price_history GROUP BY ALL
), resent AS (
    SELECT retailer, run_id, count(*) AS size, {_PRICE_SUM}
    FROM (SELECT DISTINCT * FROM accepted) GROUP BY ALL
)
SELECT retailer, run_id,
       CASE WHEN resent.size IS NULL THEN 'kept' WHEN stored.size IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(stored.size, 0) AS rows_before, coalesce(resent.size, stored.size) AS rows_after,
       coalesce(resent.price_sum, stored.price_sum) AS price_sum
FROM stored FULL JOIN resent USING (retailer, run_id)
"""

HISTORY_VERSIONS = f"""{_WITH_ACCEPTED}, versions AS (
    SELECT (row_number() OVER (ORDER BY received_date NULLS FIRST) - 1)::INTEGER AS version, *
    FROM (SELECT {utc_day("received_at")} AS received_date FROM accepted UNION SELECT NULL)
), contents AS (
    SELECT * FROM versions
    JOIN grown ON received_at IS NULL OR {utc_day("received_at")} <= received_date
), shelves AS (
    SELECT version, lag(version) OVER versions_in_order IS NOT NULL
                    AND base_price IS DISTINCT FROM lag(base_price) OVER versions_in_order AS moved
    FROM ({newest("SELECT * FROM contents WHERE status = 'OK'", f"version, {PRODUCT_KEY_SQL}")})
    WINDOW versions_in_order AS (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY version)
)
SELECT *, (SELECT count(*) FROM contents WHERE version = versions.version) AS history_rows,
       (SELECT count(*) FROM shelves WHERE version = versions.version) AS products,
       (SELECT count(*) FROM shelves WHERE version = versions.version AND moved)
           AS repriced_products
FROM versions
"""

BACKFILL_HISTORY = f"SELECT {OBSERVATION_COLUMNS} FROM ({CARDS_WITHIN_PAGE_CAP})"

COMPACT_HISTORY = f"""
SELECT retailer, run_id, count(*) FILTER (stage = 'all') AS rows_before,
       rows_before - count(*) FILTER (stage = 'ok') AS not_ok,
       count(*) FILTER (stage = 'ok') - count(*) FILTER (stage = 'distinct') AS exact_repeats,
       count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'kept') AS conflicts,
       count(*) FILTER (stage = 'kept') AS rows_after
FROM (SELECT retailer, run_id, 'all' AS stage FROM price_history
      UNION ALL SELECT retailer, run_id, 'ok' FROM ({OBSERVATIONS})
      UNION ALL SELECT retailer, run_id, 'distinct' FROM (SELECT DISTINCT * FROM ({OBSERVATIONS}))
      UNION ALL SELECT retailer, run_id, 'kept'
                FROM ({newest(OBSERVATIONS, f"{PRODUCT_KEY_SQL}, scraped_at")}))
GROUP BY retailer, run_id
"""

_DERIVED = "variant, sugar_class, container, is_flavoured, pack_count, total_litres, unit_price"
_TITLED = f"""
SELECT {PRODUCT_KEY_SQL}, scraped_at, title AS name, base_price, struct_pack({_DERIVED}) AS stored
FROM ({OBSERVATIONS}) WHERE title IS NOT NULL
"""
_CHANGES = ", ".join(
    f"if({name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
    for name in sorted(_DERIVED.split(", "))
)
RECLASSIFY_HISTORY = f"""
SELECT {PRODUCT_KEY_SQL}, scraped_at, {_DERIVED}, concat_ws(',', {_CHANGES}) AS changed_columns
FROM ({with_derived_columns(_TITLED)}) WHERE changed_columns != ''
"""

MERGE_LATEST_PRICES = f"""{_WITH_ACCEPTED}
SELECT {SHELF_COLUMNS},
       CASE WHEN count(record_id) OVER product = 0 THEN 'untouched'
            WHEN count(record_id) OVER product = count(*) OVER product THEN 'inserted'
            WHEN record_id IS NULL THEN 'ignored' ELSE 'updated' END AS action
FROM (SELECT * FROM ({LATEST_PRICES}) UNION ALL BY NAME SELECT * FROM accepted)
WINDOW product AS (PARTITION BY {PRODUCT_KEY_SQL})
QUALIFY row_number() OVER (product ORDER BY scraped_at DESC, record_id DESC NULLS LAST) = 1
"""

UPDATE_DAILY_TREND = _WITH_ACCEPTED + trend(
    "grown",
    f"""count(*) AS observations,
        sum(count(record_id)) OVER (PARTITION BY {utc_day()}) > 0 AS refreshed""",
)

PRICE_SPELLS = f"""{_WITH_ACCEPTED}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY date)
              - row_number() OVER (PARTITION BY {PRODUCT_KEY_SQL}, base_price ORDER BY date) AS island
    FROM ({daily_prices_sql("grown")})
)
SELECT {PRODUCT_KEY_SQL}, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY min(date)) AS valid_to,
       max(date) AS last_seen, base_price, count(*) AS days_observed
FROM islands GROUP BY {PRODUCT_KEY_SQL}, base_price, island
"""
