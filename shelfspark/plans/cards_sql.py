"""DuckDB equivalents of the queries in ``cards`` that do not require HTML parsing."""

from shelfspark.plans.common_sql import WHITESPACE_PATTERN, strip_whitespace

PARSED_CARDS = rf"""
SELECT *, {strip_whitespace(r"nullif(regexp_extract(name, '\(([^)]+)\)', 1), '')")} AS pack,
       try_cast(regexp_extract(raw_text, '€{WHITESPACE_PATTERN}?([0-9]+\.[0-9][0-9])', 1) AS DOUBLE)
           AS base_price
FROM (SELECT *, if(contains(raw_text, ','), {strip_whitespace("split_part(raw_text, ',', 1)")}, raw_text)
                AS name
      FROM product_cards)
"""

_SIZE = rf"([0-9.]+){WHITESPACE_PATTERN}*(ml|l)($|[^\pL0-9_])"


def with_derived_columns(source_sql: str) -> str:
    """Return SQL that adds the title-derived columns to a query with ``name`` and ``base_price``."""
    return f"""
    WITH tagged AS (
        SELECT *,
            CASE WHEN regexp_matches(low, 'zero|no sugar') THEN 'zero'
                 WHEN regexp_matches(low, 'diet|light') THEN 'diet' ELSE 'full' END AS sugar_class,
            CASE WHEN low LIKE '%cherry%' THEN 'Cherry' WHEN low LIKE '%vanilla%' THEN 'Vanilla'
                 WHEN low LIKE '%zero%' THEN 'Zero Sugar' WHEN low LIKE '%diet%' THEN 'Diet Coke'
                 ELSE 'Original' END AS variant,
            CASE WHEN low LIKE '%can%' THEN 'Can' WHEN low LIKE '%glass%' THEN 'Glass'
                 ELSE 'PET' END AS container,
            regexp_matches(low, 'cherry|vanilla') AS is_flavoured,
            regexp_matches(low, 'caffeine[ -]free|decaf') AS is_caffeine_free,
            if(regexp_matches(low, 'twin{WHITESPACE_PATTERN}*pack'), 2,
               coalesce(try_cast(regexp_extract(low, '([0-9]+){WHITESPACE_PATTERN}*pack', 1) AS INTEGER), 1))
                AS pack_count,
            try_cast(regexp_extract(low, '{_SIZE}', 1) AS DOUBLE)
                / if(regexp_extract(low, '{_SIZE}', 2) = 'ml', 1000, 1) AS unit_litres
        FROM (SELECT *, lower(name) AS low FROM ({source_sql}))
    ), measured AS (
        SELECT *, printf('%.4f', nullif(unit_litres, 0) * pack_count)::DOUBLE AS total_litres
        FROM tagged
    )
    SELECT *,
           printf('%.2f', nullif(base_price, 0) / nullif(total_litres, 0))::DOUBLE AS unit_price
    FROM measured
    """


DESCRIBED_CARDS = with_derived_columns(PARSED_CARDS)


def _select_card_columns(columns: str) -> str:
    return f"SELECT card_id, {columns} FROM ({DESCRIBED_CARDS})"


PARSE_CARD_TEXT = _select_card_columns("name, pack, base_price")
EXTRACT_PRICE = _select_card_columns("base_price")
EXTRACT_NAME = _select_card_columns("name")
EXTRACT_PACK = _select_card_columns("pack")
CLASSIFY_TITLES = _select_card_columns(
    "sugar_class, variant, container, is_flavoured, is_caffeine_free"
)
TAG_SUGAR_CLASS = _select_card_columns("sugar_class")
TAG_VARIANT = _select_card_columns("variant")
TAG_FLAVOURED = _select_card_columns("is_flavoured")
TAG_CONTAINER = _select_card_columns("container")
PRICE_PER_LITRE = _select_card_columns(
    "base_price, pack_count, total_litres, unit_price"
)
MULTIPACK_COUNT = _select_card_columns("pack_count")
UNIT_VOLUME = _select_card_columns("unit_litres")
TOTAL_VOLUME = _select_card_columns("total_litres")
DROP_UNPRICED = f"{EXTRACT_PRICE} WHERE base_price IS NOT NULL"

ATTACH_RETAILER = """
SELECT card_id, retailer, market, currency FROM product_cards LEFT JOIN retailers USING (retailer)
"""

FILTER_BRANDS = """
SELECT card_id, retailer, brand FROM product_cards card
WHERE retailer NOT IN (SELECT retailer FROM allowed_brands)
   OR EXISTS (SELECT 1 FROM allowed_brands listed
              WHERE listed.retailer = card.retailer
                AND lower(listed.brand) = lower(coalesce(card.brand, '')))
"""

ELIGIBLE_CARDS = f"""
SELECT card.*, market, currency, coalesce(max_skus_per_run, 60) AS cap
FROM ({DESCRIBED_CARDS}) card LEFT JOIN retailers USING (retailer)
WHERE base_price IS NOT NULL AND card_id IN (SELECT card_id FROM ({FILTER_BRANDS}))
"""

_ADMITTED = "retailer, run_id, sku, card_id, query_idx, card_pos, base_price"
_FIRST_CARDS = f"""
SELECT * FROM ({ELIGIBLE_CARDS})
QUALIFY row_number() OVER (PARTITION BY retailer, run_id, sku
                           ORDER BY query_idx, card_pos, card_id) = 1
"""
FIRST_SEEN_DEDUP = f"SELECT {_ADMITTED} FROM ({_FIRST_CARDS})"

CAP_SKUS_PER_RUN = f"""
SELECT retailer, run_id, sku,
       row_number() OVER (PARTITION BY retailer, run_id ORDER BY query_idx, card_pos, card_id)
           AS position,
       card_id, base_price,
       greatest(count(*) OVER (PARTITION BY retailer, run_id) - cap, 0) AS refused_skus
FROM ({_FIRST_CARDS}) QUALIFY position <= cap
"""

CARDS_WITHIN_PAGE_CAP = f"""
WITH RECURSIVE cards AS MATERIALIZED (
    SELECT * FROM ({ELIGIBLE_CARDS})
    WHERE cap > 0
    QUALIFY row_number() OVER (PARTITION BY retailer, run_id, query_idx, sku
                               ORDER BY card_pos, card_id) = 1
), pages AS MATERIALIZED (
    SELECT retailer, run_id, query_idx, cap, list(sku ORDER BY card_pos, card_id) AS skus,
           row_number() OVER (PARTITION BY retailer, run_id ORDER BY query_idx) AS page_no
    FROM cards GROUP BY retailer, run_id, query_idx, cap
), progress AS (
    SELECT retailer, run_id, page_no, []::VARCHAR[] AS seen FROM pages WHERE page_no = 1
    UNION ALL
    SELECT retailer, run_id, page_no + 1,
           seen || list_slice([s FOR s IN skus IF NOT list_contains(seen, s)], 1, cap::BIGINT + 1)
    FROM progress JOIN pages USING (retailer, run_id, page_no)
), admitted AS (
    SELECT retailer, run_id, query_idx,
           unnest(list_slice([s FOR s IN skus IF NOT list_contains(seen, s)], 1, cap)) AS sku
    FROM progress JOIN pages USING (retailer, run_id, page_no)
)
SELECT * FROM cards JOIN admitted USING (retailer, run_id, query_idx, sku)
"""
CAP_SKUS_PER_PAGE = f"SELECT {_ADMITTED} FROM ({CARDS_WITHIN_PAGE_CAP})"

ADMISSION_FUNNEL = f"""
SELECT retailer, run_id, count(*) AS cards,
       count(*) FILTER (NOT allowed) AS wrong_brand,
       count(*) FILTER (allowed AND base_price IS NULL) AS unpriced,
       count(base_price) FILTER (allowed)
           - count(DISTINCT sku) FILTER (allowed AND base_price IS NOT NULL) AS repeated_sku,
       count(DISTINCT sku) FILTER (allowed AND base_price IS NOT NULL)
           - count(*) FILTER (kept) AS lost_to_cap,
       count(*) FILTER (kept) AS admitted
FROM (SELECT *, card_id IN (SELECT card_id FROM ({FILTER_BRANDS})) AS allowed,
             card_id IN (SELECT card_id FROM ({CARDS_WITHIN_PAGE_CAP})) AS kept
      FROM ({PARSED_CARDS}))
GROUP BY retailer, run_id
"""

OBSERVATION_COLUMNS = """
scraped_at, retailer, market, currency, sku AS product_id,
coalesce(nullif(brand, ''), 'Unknown') AS brand, variant, sugar_class,
coalesce(nullif(pack, ''), 'Unknown') AS pack, container, name AS title, base_price, unit_price,
'litre' AS unit_price_basis, promo AS clubcard_price_text, NULL::DOUBLE AS deposit,
NULL::DOUBLE AS sugar_g_per_serving, coalesce(nullif(url, ''), page_url) AS source_url,
'OK' AS status, pack_count, total_litres, is_flavoured, run_id
"""
BUILD_OBSERVATIONS = f"SELECT card_id, {OBSERVATION_COLUMNS} FROM ({_FIRST_CARDS})"

FAILURE_ROWS = """
SELECT page_id, scraped_at, retailer, market, currency, 'query:' || query AS product_id,
       '-' AS brand, '-' AS variant, '-' AS sugar_class, '-' AS pack, '-' AS container,
       NULL::VARCHAR AS title, NULL::DOUBLE AS base_price, NULL::DOUBLE AS unit_price,
       NULL::VARCHAR AS unit_price_basis, NULL::VARCHAR AS clubcard_price_text,
       NULL::DOUBLE AS deposit, NULL::DOUBLE AS sugar_g_per_serving, page_url AS source_url,
       CASE WHEN fetch_error IS NOT NULL THEN 'PARSE_ERROR:' || fetch_error
            WHEN http_status IS NULL THEN 'PARSE_ERROR:Unknown'
            ELSE 'HTTP_' || http_status END AS status,
       1 AS pack_count, NULL::DOUBLE AS total_litres, false AS is_flavoured, run_id
FROM listing_pages LEFT JOIN retailers USING (retailer)
WHERE fetch_error IS NOT NULL OR http_status IS DISTINCT FROM 200
"""
