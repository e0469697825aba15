"""DuckDB SQL equivalents of the exact queries in ``pricing`` that need no HTML parser."""

from shelfspark.plans.common_sql import (
    FORMAT_KEY_SQL,
    OBSERVATIONS,
    PRODUCT_KEY_SQL,
    CURRENT_SNAPSHOT,
    to_cents,
    daily_prices_sql,
    newest,
    normalise_text,
    round_quotient,
)

_BY_DAY = f"(PARTITION BY {PRODUCT_KEY_SQL} ORDER BY date)"
_MONEY = r"[€£]([0-9]+(\.[0-9]+)?)"


def with_promotion_terms(source_sql: str) -> str:
    """Build SQL that adds kind, promo_price and depth. Intermediate amounts are in millionths."""

    def amount_sql(pattern: str) -> str:
        digits = f"nullif(regexp_extract(offer, '{pattern}', 1), '')"
        return f"({digits}::DECIMAL(30, 6) * 1000000)::HUGEINT"

    return f"""
    WITH numbers AS (
        SELECT *, {to_cents("base_price")} * 10000 AS shelf,
               nullif(regexp_extract(offer, '([0-9]+) for {_MONEY}', 1), '')::HUGEINT AS bundle,
               {amount_sql(f"[0-9] for {_MONEY}")} AS bundle_price,
               nullif(regexp_extract(offer, 'save ([0-9]+)%', 1), '')::HUGEINT AS percent_off,
               {amount_sql(f"save {_MONEY}")} AS amount_off,
               {amount_sql(f"only {_MONEY}")} AS fixed_price
        FROM (SELECT *, {normalise_text("clubcard_price_text")} AS offer FROM ({source_sql}))
    ), kinds AS (
        SELECT *, coalesce(bundle, 1) AS packs,
               CASE WHEN bundle IS NOT NULL THEN 'multibuy'
                    WHEN percent_off IS NOT NULL THEN 'percent'
                    WHEN amount_off IS NOT NULL THEN 'amount'
                    WHEN fixed_price IS NOT NULL THEN 'fixed'
                    WHEN contains(offer, 'half price') THEN 'half' ELSE 'other' END AS kind,
               coalesce(bundle_price, shelf * (100 - percent_off) // 100, shelf - amount_off,
                        fixed_price, if(contains(offer, 'half price'), shelf // 2, NULL)) AS paid
        FROM numbers
    )
    SELECT *, {round_quotient("paid", "packs * 1000000", 4)} AS promo_price,
           {round_quotient("packs * shelf - paid", "packs * shelf", 4)} AS depth
    FROM kinds
    """


PROMO_DEPTH = f"""
SELECT {PRODUCT_KEY_SQL}, scraped_at, base_price, kind, promo_price, depth
FROM ({with_promotion_terms(f"{OBSERVATIONS} AND base_price > 0 AND clubcard_price_text != ''")})
"""

PROMO_FREQUENCY = f"""
SELECT {PRODUCT_KEY_SQL}, count(DISTINCT date) AS observed_days,
       count(DISTINCT date) FILTER (clubcard_price_text != '') AS promoted_days,
       promoted_days / observed_days AS promo_share,
       count(DISTINCT clubcard_price_text) FILTER (clubcard_price_text != '') AS distinct_offers,
       min(date) FILTER (clubcard_price_text != '') AS first_promoted,
       max(date) FILTER (clubcard_price_text != '') AS last_promoted
FROM ({OBSERVATIONS}) GROUP BY {PRODUCT_KEY_SQL}
"""

PROMO_EPISODES = f"""
WITH days AS (
    SELECT {PRODUCT_KEY_SQL}, date, bool_or(coalesce(clubcard_price_text, '') != '') AS promoted
    FROM ({OBSERVATIONS}) GROUP BY ALL
), islands AS (
    SELECT *, max(date) OVER (PARTITION BY {PRODUCT_KEY_SQL}) AS last_day,
           row_number() OVER {_BY_DAY}
               - row_number() OVER (PARTITION BY {PRODUCT_KEY_SQL}, promoted ORDER BY date) AS island
    FROM days
)
SELECT {PRODUCT_KEY_SQL}, min(date) AS start_date, max(date) AS end_date, count(*) AS promoted_days,
       (min(date) - lag(max(date)) OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY min(date)))::INTEGER
           AS days_since_previous,
       max(date) = last_day AS is_open
FROM islands WHERE promoted GROUP BY {PRODUCT_KEY_SQL}, island, last_day
"""

PROMO_PRIOR_PRICE = f"""
SELECT {PRODUCT_KEY_SQL}, start_date,
       max(base_price) FILTER (date = start_date) AS start_price,
       count(*) FILTER (start_date - date BETWEEN 1 AND 30) AS prior_days,
       min(base_price) FILTER (start_date - date BETWEEN 1 AND 30) AS prior_low,
       start_price > prior_low AS is_raised,
       100 * (start_price - prior_low) / prior_low AS raise_pct
FROM ({PROMO_EPISODES}) LEFT JOIN ({daily_prices_sql()}) USING ({PRODUCT_KEY_SQL})
GROUP BY {PRODUCT_KEY_SQL}, start_date
"""

FREQUENT_PROMOTIONS = f"""
SELECT market, offer, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY market))::BIGINT AS promoted_rows
FROM (SELECT market, {normalise_text("clubcard_price_text")} AS offer FROM ({OBSERVATIONS}))
WHERE offer != '' GROUP BY market, offer QUALIFY estimated_rows * 100 >= promoted_rows
"""

DAILY_PRICE_PANEL = f"""
WITH prices AS ({daily_prices_sql()}), calendar AS (
    SELECT {PRODUCT_KEY_SQL}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM prices GROUP BY {PRODUCT_KEY_SQL}
), carried AS (
    SELECT calendar.*, base_price, (calendar.date - prices.date)::INTEGER AS age_days
    FROM calendar ASOF JOIN prices USING ({PRODUCT_KEY_SQL}, date)
)
SELECT *, avg(base_price) OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY date ROWS 6 PRECEDING) AS mean_7d
FROM carried
"""

PRICE_CHANGES = f"""
SELECT {PRODUCT_KEY_SQL}, date, previous_date, old_price, base_price AS new_price,
       100 * (base_price - old_price) / old_price AS change_pct,
       (date - coalesce(lag(date) OVER {_BY_DAY}, first_day))::INTEGER AS days_held
FROM (SELECT *, lag(date) OVER days AS previous_date, lag(base_price) OVER days AS old_price,
             min(date) OVER days AS first_day
      FROM ({daily_prices_sql()}) WINDOW days AS {_BY_DAY})
WHERE base_price != old_price
"""

PRICE_INDEX = f"""
WITH prices AS (
    SELECT *, dense_rank() OVER (PARTITION BY retailer ORDER BY date) AS day_no
    FROM ({daily_prices_sql()})
), links AS (
    SELECT today.retailer, today.date, count(earlier.base_price) AS matched_products,
           coalesce(geomean(today.base_price / earlier.base_price), 1) AS link
    FROM prices today LEFT JOIN prices earlier
      ON earlier.retailer = today.retailer AND earlier.product_id = today.product_id
     AND earlier.day_no = today.day_no - 1
    GROUP BY today.retailer, today.date
)
SELECT *, 100 * product(link) OVER (PARTITION BY retailer ORDER BY date) AS price_index FROM links
"""

PRICE_OUTLIERS = f"""
WITH prices AS ({daily_prices_sql()}), compared AS (
    SELECT {PRODUCT_KEY_SQL}, own.date, own.base_price, count(*)::INTEGER AS neighbours,
           median(round(near.base_price * 100)) AS usual, round(own.base_price * 100) AS price
    FROM prices own JOIN prices near USING ({PRODUCT_KEY_SQL})
    WHERE abs(near.date - own.date) BETWEEN 1 AND 7
    GROUP BY {PRODUCT_KEY_SQL}, own.date, own.base_price
)
SELECT {PRODUCT_KEY_SQL}, date, base_price, usual / 100 AS usual_price, neighbours, price / usual AS ratio
FROM compared WHERE neighbours >= 3 AND (price > 3 * usual OR 3 * price < usual)
"""

_MEASURED = (
    f"{OBSERVATIONS} AND title IS NOT NULL AND total_litres > 0 AND unit_price > 0"
)
SHRINKING_PACKS = f"""
SELECT *, 100 * (old_litres - new_litres) / old_litres AS shrink_pct
FROM (SELECT {PRODUCT_KEY_SQL}, date, lag(title) OVER days AS old_title, title AS new_title,
             lag(total_litres) OVER days AS old_litres, total_litres AS new_litres,
             lag(unit_price) OVER days AS old_unit_price, unit_price AS new_unit_price
      FROM ({newest(_MEASURED, f"{PRODUCT_KEY_SQL}, date")}) WINDOW days AS {_BY_DAY})
WHERE new_title != old_title AND new_litres < old_litres AND new_unit_price > old_unit_price
"""

_ITEM = f"brand, variant, sugar_class, {FORMAT_KEY_SQL}"


def _filter_identified_items(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (lower(brand) AS brand) FROM (
        SELECT * FROM ({source_sql})
        WHERE unit_price > 0 AND brand != 'Unknown' AND pack != 'Unknown' AND variant IS NOT NULL
          AND sugar_class IS NOT NULL AND container IS NOT NULL AND pack_count IS NOT NULL)
    """


CROSS_RETAILER_COMPARISON = f"""
WITH offers AS (
    SELECT currency, {_ITEM}, retailer, min(unit_price) AS unit_price
    FROM ({_filter_identified_items(CURRENT_SNAPSHOT)}) GROUP BY ALL
)
SELECT currency, {_ITEM}, own.retailer, own.unit_price, count(*) AS retailer_count,
       1 + count(*) FILTER (rival.unit_price < own.unit_price) AS price_rank,
       min(rival.unit_price) AS cheapest_price,
       100 * (own.unit_price - cheapest_price) / cheapest_price AS gap_pct
FROM offers own JOIN offers rival USING (currency, {_ITEM})
GROUP BY currency, {_ITEM}, own.retailer, own.unit_price HAVING count(*) > 1
"""

PRICE_FOLLOWERS = f"""
WITH prices AS (
    SELECT market, {_ITEM}, retailer, date, {to_cents("min(unit_price)")} AS price
    FROM ({_filter_identified_items(OBSERVATIONS)}) GROUP BY ALL
), cuts AS (
    SELECT * FROM prices
    QUALIFY 100 * price
            <= 97 * lag(price) OVER (PARTITION BY market, {_ITEM}, retailer ORDER BY date)
), followed AS (
    SELECT market, led.retailer AS leader, answer.retailer AS follower,
           min(answer.date - led.date) AS lag_days
    FROM cuts led JOIN cuts answer USING (market, {_ITEM})
    WHERE answer.retailer != led.retailer AND answer.date - led.date BETWEEN 1 AND 7
    GROUP BY market, {_ITEM}, led.date, led.retailer, answer.retailer
), totals AS (
    SELECT market, retailer AS leader, count(*) AS leader_cuts FROM cuts GROUP BY ALL
)
SELECT market, leader, follower, count(*) AS followed_cuts, avg(lag_days) AS mean_lag_days,
       leader_cuts
FROM followed JOIN totals USING (market, leader) GROUP BY ALL
"""

PACK_SIZE_INVERSIONS = f"""
WITH packs AS (
    SELECT *, lower(brand) AS maker FROM ({CURRENT_SNAPSHOT})
    WHERE unit_price > 0 AND total_litres > 0 AND brand != 'Unknown'
)
SELECT retailer, own.product_id, own.total_litres, own.unit_price,
       rival.product_id AS smaller_product_id, rival.total_litres AS smaller_litres,
       rival.unit_price AS smaller_unit_price,
       100 * (own.unit_price - rival.unit_price) / rival.unit_price AS premium_pct
FROM packs own JOIN packs rival USING (retailer, maker, variant, sugar_class)
WHERE rival.total_litres < own.total_litres AND rival.unit_price < own.unit_price
QUALIFY row_number() OVER (PARTITION BY retailer, own.product_id
                           ORDER BY rival.unit_price, rival.product_id) = 1
"""

MULTIPACK_SAVINGS = f"""
WITH packs AS ({_filter_identified_items(CURRENT_SNAPSHOT)})
SELECT retailer, multi.product_id, multi.pack_count, multi.unit_price,
       min(single.unit_price) AS single_unit_price,
       100 * (single_unit_price - multi.unit_price) / single_unit_price AS saving_pct
FROM packs multi JOIN packs single USING (retailer, brand, variant, sugar_class, pack, container)
WHERE multi.pack_count > 1 AND single.pack_count = 1
GROUP BY retailer, multi.product_id, multi.pack_count, multi.unit_price
"""

ASSORTMENT_CHANGES = f"""
WITH ranges AS (
    SELECT retailer, week, list(DISTINCT product_id) AS ids FROM ({OBSERVATIONS}) GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(ids) OVER weeks, []) AS last_ids,
           flatten(coalesce(list(ids) OVER (weeks ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            [])) AS old_ids
    FROM ranges WINDOW weeks AS (PARTITION BY retailer ORDER BY week)
)
SELECT retailer, week, len(ids) AS products,
       len(ids) - len(list_intersect(ids, old_ids)) AS listed,
       len(list_intersect(ids, old_ids)) - len(list_intersect(ids, last_ids)) AS returned,
       len(last_ids) - len(list_intersect(ids, last_ids)) AS dropped
FROM compared
"""

PRICE_CUBE = f"""
SELECT currency, grouping(week, retailer, sugar_class)::INTEGER AS level, week, retailer,
       sugar_class, count(*) AS observations, count(DISTINCT product) AS products,
       count(*) FILTER (clubcard_price_text != '') AS promoted_rows,
       avg(unit_price) AS mean_unit_price, min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price
FROM (SELECT *, ({PRODUCT_KEY_SQL}) AS product FROM ({OBSERVATIONS}))
GROUP BY currency, CUBE (week, retailer, sugar_class)
"""

_BRAND = "market, currency, brand"
_PACK = f"{_BRAND}, variant, sugar_class, container, pack_count, total_litres"
RANGE_GAPS = f"""
WITH kept AS (
    SELECT * REPLACE (lower(brand) AS brand)
    FROM (SELECT *, max(date) OVER (PARTITION BY retailer) - date <= 6 AS is_current FROM ({CURRENT_SNAPSHOT}))
    WHERE brand != 'Unknown' AND total_litres > 0
      AND {_PACK.replace(",", " IS NOT NULL AND")} IS NOT NULL
), carriers AS (
    SELECT *, count(*) OVER (PARTITION BY {_BRAND}) AS brand_retailers
    FROM (SELECT DISTINCT {_BRAND}, retailer FROM kept WHERE is_current)
), packs AS (
    SELECT {_PACK}, list(DISTINCT retailer) AS stockists,
           min(unit_price) FILTER (unit_price > 0) AS lowest_unit_price
    FROM kept WHERE is_current GROUP BY ALL
)
SELECT {_PACK}, retailer, len(stockists) AS stocking_retailers, brand_retailers,
       100 * stocking_retailers / brand_retailers AS distribution_pct,
       lowest_unit_price, last_listed
FROM packs JOIN carriers USING ({_BRAND})
LEFT JOIN (SELECT {_PACK}, retailer, max(date) AS last_listed FROM kept GROUP BY ALL)
    USING ({_PACK}, retailer)
WHERE len(stockists) >= 2 AND NOT list_contains(stockists, retailer)
"""
