"""DuckDB SQL equivalents of the queries in ``reports``."""

from shelfspark.plans.common_sql import (
    COMPARABLE_OBSERVATIONS,
    FORMAT_KEY_SQL,
    OBSERVATIONS,
    PRODUCT_KEY_SQL,
    CURRENT_SNAPSHOT,
    to_cents,
    iso_text,
    newest,
    normalise_text,
    round_quotient,
    utc_day,
)
from shelfspark.plans.pricing_sql import with_promotion_terms

SHELF_COLUMNS = f"""
{PRODUCT_KEY_SQL}, brand, variant, pack, pack_count, container, sugar_class, base_price, unit_price,
total_litres, is_flavoured, clubcard_price_text, scraped_at
"""
LATEST_PRICES = f"SELECT {SHELF_COLUMNS} FROM ({CURRENT_SNAPSHOT})"

_COMPARED = newest(COMPARABLE_OBSERVATIONS)
_COUNTS = """
count(*) FILTER (sugar_class = 'full') AS full_products,
count(*) FILTER (sugar_class = 'zero') AS zero_products
"""
_GAP = "full_sum * zero_products - zero_sum * full_products"
_PERCENT = round_quotient(f"100 * ({_GAP})", "zero_sum * full_products", 1)
_FIGURES = f"""
{round_quotient("full_sum", "100 * full_products", 2)} AS full_per_litre,
{round_quotient("zero_sum", "100 * zero_products", 2)} AS zero_per_litre,
{round_quotient(_GAP, "100 * full_products * zero_products", 2)} AS spread_per_litre,
{_PERCENT} AS spread_pct
"""


def _sugar_class_totals_sql(
    products: str, keys: str, price: str = to_cents("unit_price")
) -> str:
    return f"""
    SELECT {keys}, {_COUNTS}, max(date) FILTER (sugar_class = 'full') AS as_of,
           sum({price}) FILTER (sugar_class = 'full') AS full_sum,
           sum({price}) FILTER (sugar_class = 'zero') AS zero_sum
    FROM ({products}) GROUP BY {keys} HAVING full_products > 0 AND zero_products > 0
    """


SUGAR_TAX_SPREAD = f"SELECT {FORMAT_KEY_SQL}, {_FIGURES} FROM ({_sugar_class_totals_sql(_COMPARED, FORMAT_KEY_SQL)})"

FORMAT_CLASS_MEANS = f"""
SELECT {FORMAT_KEY_SQL}, {_COUNTS},
       avg(unit_price) FILTER (sugar_class = 'full') AS full_per_litre,
       avg(unit_price) FILTER (sugar_class = 'zero') AS zero_per_litre
FROM ({_COMPARED}) GROUP BY ALL
"""

_SHOP_FORMAT = f"retailer, currency, brand, {FORMAT_KEY_SQL}"
_SHOP_PAIRS = _sugar_class_totals_sql(
    f"SELECT * REPLACE (lower(brand) AS brand) FROM ({_COMPARED})", _SHOP_FORMAT
)
SPREAD_BY_RETAILER = f"""
SELECT {_SHOP_FORMAT}, full_products, zero_products, {_FIGURES} FROM ({_SHOP_PAIRS})
"""

_SIZE = r"(?:^|[^0-9.,])([0-9]+(?:[.,][0-9]+)?) ?(ml|cl|l|ltr|litres?|liters?)(?:$|\PL)"
_COUNT = r"(?:^|[^0-9.,])([0-9]+)(?:[ -]?(?:pack|pk)(?:$|\PL)| ?[x×] ?[0-9])"
_TITLED = newest(
    f"{OBSERVATIONS} AND NOT is_flavoured AND base_price > 0 AND title IS NOT NULL"
)
_SIZED = f"""
SELECT *, round(try_cast(replace(regexp_extract(text, '{_SIZE}', 1), ',', '.') AS DOUBLE)
                * CASE regexp_extract(text, '{_SIZE}', 2) WHEN 'ml' THEN 1 WHEN 'cl' THEN 10
                  ELSE 1000 END)::INTEGER AS size_ml,
       if(regexp_matches(text, 'twin[ -]?pack'), 2,
          coalesce(try_cast(regexp_extract(text, '{_COUNT}', 1) AS INTEGER), 1)) AS unit_count
FROM (SELECT *, {normalise_text("title")} AS text FROM ({_TITLED})) WHERE size_ml * unit_count > 0
"""
_TRUE_FORMAT = "currency, size_ml, container, unit_count"
_TRUE_PRICE = round_quotient(
    f"1000 * {to_cents('base_price')}", "size_ml * unit_count", 0
)
SPREAD_BY_SIZE = f"""
SELECT {_TRUE_FORMAT}, {_FIGURES}
FROM ({_sugar_class_totals_sql(_SIZED, _TRUE_FORMAT, f"({_TRUE_PRICE})::HUGEINT")})
"""

_DAILY_CHOICES = newest(COMPARABLE_OBSERVATIONS, f"{PRODUCT_KEY_SQL}, date")
_STANDING_CHOICES = f"""
SELECT * FROM (SELECT *, lead(date) OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY date) AS replaced_on
               FROM ({_DAILY_CHOICES}))
JOIN (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS evening
      FROM ({OBSERVATIONS}))
  ON date <= evening AND evening < coalesce(replaced_on, 'infinity'::DATE)
"""
SPREAD_BY_DAY = f"""
SELECT evening AS date, {FORMAT_KEY_SQL}, {_FIGURES}
FROM ({_sugar_class_totals_sql(_STANDING_CHOICES, f"evening, {FORMAT_KEY_SQL}")})
"""

_DISCOUNTS = f"""
SELECT *, if(base_price > 0 AND depth > 0 AND depth < 1, round(depth * 10000), 0)::HUGEINT AS off
FROM ({with_promotion_terms(_COMPARED)}) WHERE sugar_class IN ('full', 'zero')
"""
PROMO_ADJUSTED_SPREAD = f"""
WITH discounted AS (
    SELECT ({FORMAT_KEY_SQL}) AS format, count(*) FILTER (off > 0) AS discounted_products
    FROM ({_DISCOUNTS}) GROUP BY ALL
), shelf AS (
    SELECT ({FORMAT_KEY_SQL}) AS format, spread_pct AS shelf_spread_pct FROM ({SUGAR_TAX_SPREAD})
), paid AS (
    SELECT ({FORMAT_KEY_SQL}) AS format, *
    FROM ({_sugar_class_totals_sql(_DISCOUNTS, FORMAT_KEY_SQL, f"{to_cents('unit_price')} * (10000 - off)")})
)
SELECT {FORMAT_KEY_SQL}, discounted_products, shelf_spread_pct,
       full_sum / full_products / 1e6 AS paid_full_per_litre,
       zero_sum / zero_products / 1e6 AS paid_zero_per_litre, {_PERCENT} AS paid_spread_pct
FROM paid JOIN shelf USING (format) JOIN discounted USING (format)
"""

PRICE_MATCHED_PACKS = f"""
SELECT retailer, maker AS brand, {FORMAT_KEY_SQL}, count(*) AS paired_days,
       count(*) FILTER (gap = 0) AS matched_days, count(*) FILTER (gap > 0) AS dearer_days,
       count(*) FILTER (gap < 0) AS cheaper_days, max(date) FILTER (gap = 0) AS last_matched
FROM (SELECT retailer, lower(brand) AS maker, {FORMAT_KEY_SQL}, date,
             min(unit_price) FILTER (sugar_class = 'full')
                 - min(unit_price) FILTER (sugar_class = 'zero') AS gap
      FROM ({_DAILY_CHOICES}) GROUP BY ALL)
WHERE gap IS NOT NULL GROUP BY ALL
"""

LEVY_PASS_THROUGH = f"""
WITH spreads AS (
    SELECT *, {_FIGURES}
    FROM ({_SHOP_PAIRS}) LEFT JOIN (SELECT retailer, market FROM retailers) USING (retailer)
)
SELECT {_SHOP_FORMAT}, spreads.market, as_of, spread_per_litre, rate_per_litre,
       spread_per_litre / nullif(rate_per_litre, 0) AS pass_through
FROM spreads ASOF LEFT JOIN levy_rates
  ON spreads.market = levy_rates.market AND as_of >= valid_from
"""

LEVY_CHANGE_EFFECT = f"""
WITH changes AS (
    SELECT market, valid_from,
           rate_per_litre - lag(rate_per_litre, 1, 0) OVER (PARTITION BY market ORDER BY valid_from)
               AS rate_change
    FROM levy_rates QUALIFY rate_change != 0
), moves AS (
    SELECT market, valid_from, rate_change, {PRODUCT_KEY_SQL}, sugar_class,
           median(round(unit_price * 100)) FILTER (date - valid_from BETWEEN 0 AND 13)
               - median(round(unit_price * 100)) FILTER (valid_from - date BETWEEN 1 AND 14) AS move
    FROM ({COMPARABLE_OBSERVATIONS}) JOIN changes USING (market) WHERE unit_price > 0 GROUP BY ALL
)
SELECT market, valid_from, rate_change, {_COUNTS},
       median(move) FILTER (sugar_class = 'full') / 100 AS full_move,
       median(move) FILTER (sugar_class = 'zero') / 100 AS zero_move,
       full_move - zero_move AS effect, effect / rate_change AS pass_through
FROM moves WHERE move IS NOT NULL
GROUP BY market, valid_from, rate_change HAVING full_products > 0 AND zero_products > 0
"""


def trend(history: str, extra_columns: str = "") -> str:
    """Build the daily trend SQL for any table with the price history schema."""
    return f"""
    SELECT {utc_day()} AS date, variant, pack, pack_count,
           avg(base_price) AS base_price, avg(unit_price) AS price_per_litre, {extra_columns}
    FROM {history} WHERE status = 'OK' AND NOT is_flavoured GROUP BY 1, 2, 3, 4
    """


DAILY_TREND = trend("price_history")

EXPORT_REPORT = f"""
SELECT 'latest' AS slice, * EXCLUDE ({PRODUCT_KEY_SQL}) REPLACE ({iso_text("scraped_at")} AS scraped_at)
FROM ({LATEST_PRICES})
UNION ALL BY NAME SELECT 'sugar_tax_spread' AS slice, * FROM ({SUGAR_TAX_SPREAD})
UNION ALL BY NAME SELECT 'trend' AS slice, * REPLACE (epoch(date)::BIGINT AS date)
FROM ({DAILY_TREND})
"""

SNAPSHOT_SUMMARY = f"""
SELECT count(*) AS skus_tracked, max(scraped_at) AS last_updated FROM ({CURRENT_SNAPSHOT})
"""
PROMOTED_SKUS = f"SELECT count(*) AS promoted_skus FROM ({CURRENT_SNAPSHOT}) WHERE clubcard_price_text != ''"

SPREAD_KPIS = f"""
SELECT count(*) AS formats_compared,
       {round_quotient("sum(tenths)", "10 * count(tenths)", 1)} AS avg_spread_pct,
       coalesce(max(coalesce(spread_pct, 0)), 0) AS max_spread_pct
FROM (SELECT *, if(spread_pct > 0, round(spread_pct * 10)::HUGEINT, NULL) AS tenths
      FROM ({SUGAR_TAX_SPREAD}))
"""
DASHBOARD_KPIS = f"""
SELECT * REPLACE (date_trunc('second', last_updated) AS last_updated)
FROM ({SNAPSHOT_SUMMARY}) POSITIONAL JOIN ({PROMOTED_SKUS}) POSITIONAL JOIN ({SPREAD_KPIS})
"""

_FORMAT_LABEL = """
if(pack_count > 1, pack_count || '× ', '') || coalesce(pack, 'null') || ' '
    || coalesce(container, 'null')
"""
_SERIES_LABEL = """
coalesce(variant, 'null') || ' ' || if(pack_count > 1, pack_count || '×', '')
    || coalesce(pack, 'null')
"""
PACK_LABELS = f"""
SELECT {PRODUCT_KEY_SQL}, {_FORMAT_LABEL} AS format_label, {_SERIES_LABEL} AS series_label FROM ({CURRENT_SNAPSHOT})
"""

SPREAD_RANKING = f"""
SELECT row_number() OVER (ORDER BY shown DESC, pack_count, pack, container) AS position,
       {FORMAT_KEY_SQL}, {_FORMAT_LABEL} AS label, spread_pct, shown > 0.05 AS is_positive,
       abs(shown) / greatest(max(abs(shown)) OVER (), 1) AS bar_share
FROM (SELECT *, coalesce(spread_pct, 0) AS shown FROM ({SUGAR_TAX_SPREAD}))
"""

PRICE_LADDER = f"""
SELECT row_number() OVER (ORDER BY coalesce(total_litres, 0) DESC, sugar_class, unit_price,
                                   {PRODUCT_KEY_SQL}) AS position,
       {PRODUCT_KEY_SQL}, {_SERIES_LABEL} AS label, sugar_class, total_litres, unit_price
FROM ({CURRENT_SNAPSHOT})
WHERE sugar_class IN ('full', 'zero') AND unit_price IS NOT NULL AND is_flavoured IS NOT TRUE
"""

TREND_SERIES = f"""
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY date, variant, pack, pack_count) AS point_no,
       count(*) OVER (PARTITION BY label) AS series_points,
       date, epoch(date)::BIGINT AS epoch_seconds, base_price
FROM (SELECT *, {_SERIES_LABEL} AS label FROM ({DAILY_TREND}))
"""

TREND_COVERAGE = f"""
SELECT count(DISTINCT date) AS trend_days, trend_days >= 2 AS has_trend FROM ({DAILY_TREND})
"""
PRICE_RANGES = f"""
SELECT min(date) AS first_date, max(date) AS last_date,
       min(base_price) AS min_base_price, max(base_price) AS max_base_price,
       (SELECT max(unit_price) FROM ({PRICE_LADDER})) AS max_unit_price
FROM ({DAILY_TREND})
"""
CHART_RANGES = f"SELECT * FROM ({TREND_COVERAGE}) POSITIONAL JOIN ({PRICE_RANGES})"
