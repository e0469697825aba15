"""DuckDB queries for the expected output of streaming jobs once all input has been processed."""

from shelfspark.plans.common_sql import OBSERVATIONS, PRODUCT_KEY_SQL, to_cents
from shelfspark.plans.monitoring_sql import GOOD_PAGE

PRICE_ALERTS = f"""
WITH prices AS (
    SELECT {PRODUCT_KEY_SQL}, scraped_at, max(base_price) AS new_price
    FROM ({OBSERVATIONS}) WHERE base_price > 0 GROUP BY ALL
), moves AS (
    SELECT {PRODUCT_KEY_SQL}, scraped_at, lag(scraped_at) OVER moments AS previous_at,
           lag(new_price) OVER moments AS old_price, new_price
    FROM prices WINDOW moments AS (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY scraped_at)
)
SELECT *, 100 * (new_price - old_price) / old_price AS change_pct
FROM moves WHERE 10 * abs({to_cents("new_price")} - {to_cents("old_price")}) >= {to_cents("old_price")}
"""

FETCH_HEALTH = f"""
SELECT retailer, to_timestamp(floor(epoch(scraped_at) / 3600) * 3600) AS hour_start,
       count(*) AS pages, count(*) FILTER ({GOOD_PAGE}) AS good_pages,
       count(*) FILTER (http_status = 403) AS blocked_pages,
       count(*) FILTER (landed_at > scraped_at + INTERVAL 1 HOUR) AS late_pages,
       good_pages = 0 AS is_down
FROM listing_pages GROUP BY 1, 2
"""
