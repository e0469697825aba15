"""DuckDB reference SQL for the ``monitoring`` queries that need no HTML parsing or iteration."""

from shelfspark.plans.common_sql import normalise_text, strip_whitespace, utc_day

GOOD_PAGE = "coalesce(http_status = 200 AND fetch_error IS NULL, false)"

SEARCH_TARGETS = """
SELECT retailer, query_idx, query,
       replace(replace(replace(search_url, '{query}', chr(1)), '{rsid}', rsid),
               chr(1), replace(query, ' ', '%20')) AS page_url
FROM search_terms JOIN retailers USING (retailer)
"""

VALIDATE_CATALOG = f"""
SELECT retailer, problem, count(*) AS entries FROM (
    SELECT retailer, 'no_query_slot' AS problem FROM retailers
    WHERE NOT contains(search_url, '{{query}}')
    UNION ALL
    SELECT retailer, 'no_terms' FROM retailers ANTI JOIN search_terms USING (retailer)
    UNION ALL
    SELECT retailer, 'unknown_retailer' FROM search_terms ANTI JOIN retailers USING (retailer)
    UNION ALL
    SELECT retailer, 'unknown_retailer' FROM allowed_brands ANTI JOIN retailers USING (retailer)
    UNION ALL
    SELECT retailer, 'repeated_term' FROM search_terms
    QUALIFY row_number() OVER (PARTITION BY retailer, {normalise_text("query")}) > 1
    UNION ALL
    SELECT retailer, 'untrimmed_brand' FROM allowed_brands WHERE brand != {strip_whitespace("brand")}
) GROUP BY ALL
"""

CATALOG_COVERAGE = f"""
WITH landed AS (
    SELECT retailer, run_id, query_idx, count(*) AS pages, bool_or({GOOD_PAGE}) AS fetched
    FROM listing_pages GROUP BY ALL
), planned AS (
    SELECT * FROM (SELECT DISTINCT retailer, run_id FROM landed) JOIN search_terms USING (retailer)
)
SELECT retailer, run_id, count(query) AS planned_terms,
       count(query) FILTER (fetched) AS fetched_terms,
       count(query) FILTER (NOT fetched) AS failed_terms,
       count(query) FILTER (fetched IS NULL) AS missing_terms,
       count(*) FILTER (query IS NULL) AS unplanned_terms,
       (sum(pages) - count(pages))::BIGINT AS extra_pages
FROM landed FULL JOIN planned USING (retailer, run_id, query_idx) GROUP BY retailer, run_id
"""

FETCH_OUTAGES = f"""
WITH runs AS (
    SELECT retailer, run_id, min(scraped_at) AS start, NOT bool_or({GOOD_PAGE}) AS down,
           count(*) AS pages, count(*) FILTER (http_status = 403) AS blocked
    FROM listing_pages GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY retailer ORDER BY start, run_id) AS run_no,
           row_number() OVER (PARTITION BY retailer, down ORDER BY start, run_id) AS like_no
    FROM runs
), outages AS (
    SELECT retailer, first(run_id ORDER BY run_no) AS first_run_id,
           last(run_id ORDER BY run_no) AS last_run_id, min(start) AS started_at, count(*) AS runs,
           sum(pages)::BIGINT AS pages, sum(blocked)::BIGINT AS blocked_pages,
           max(run_no) + 1 AS next_no
    FROM numbered WHERE down GROUP BY retailer, run_no - like_no
)
SELECT outages.* EXCLUDE (next_no), start AS recovered_at
FROM outages LEFT JOIN numbered ON numbered.retailer = outages.retailer AND run_no = next_no
"""

REQUEST_PACING_AUDIT = f"""
WITH gaps AS (
    SELECT *, (epoch_us(scraped_at) - lag(epoch_us(scraped_at))
                  OVER (PARTITION BY retailer, run_id ORDER BY scraped_at)) / 1e6 AS gap
    FROM (SELECT DISTINCT retailer, run_id, query_idx, scraped_at FROM listing_pages)
)
SELECT retailer, run_id, count(*) AS requests,
       count(*) FILTER (gap < coalesce(delay_min_seconds, 3)) AS too_fast,
       min(gap) AS min_gap_seconds, avg(gap) AS mean_gap_seconds,
       count(*) OVER (PARTITION BY retailer, {utc_day("min(scraped_at)")}) AS runs_that_day
FROM gaps LEFT JOIN retailers USING (retailer) GROUP BY retailer, run_id
"""
