"""DuckDB SQL equivalents of the plans in ``plans.visitors``."""

from siteyield.plans.defaults import HISTORY, LAST_30_DAYS, SELECTION
from siteyield.plans.shared_sql import (
    DECODED_RESPONSES,
    DAY,
    DETAIL,
    LATEST_CALL_ORDER,
    RATIOS,
    SITE_LISTS,
    ZONE,
    explode_days_sql,
    parse_date_sql,
)
from siteyield.plans.volume_sql import ALL_SITES_REPORT
from siteyield.settings import Period

VISITORS_REPORT = f"""
WITH {SITE_LISTS}, {DECODED_RESPONSES}
SELECT domain, {DAY} AS report_date,
       coalesce(visitors, 0) AS visitors, coalesce(fetch_ok, false) AS fetch_ok
FROM (SELECT DISTINCT domain FROM listed)
LEFT JOIN (SELECT * FROM day_counts WHERE report_date = {DAY}) USING (domain)
"""


def _build_traffic_report_sql(site_list_filter: str) -> str:
    return f"""
WITH {DETAIL}, {SITE_LISTS}, {DECODED_RESPONSES},
counts AS (
    SELECT domain, coalesce(visitors, 0) AS visitors
    FROM (SELECT DISTINCT domain FROM listed WHERE {site_list_filter})
    LEFT JOIN (SELECT * FROM daily_visitors WHERE report_date = {DAY}) USING (domain)
)
SELECT detail.*, visitors, {RATIOS}
FROM detail
LEFT JOIN counts USING (domain)
WHERE report_date = {DAY}
"""


TRAFFIC_REPORT = _build_traffic_report_sql("true")

SELECTED_TRAFFIC_REPORT = _build_traffic_report_sql(f"place IN ({SELECTION})")

FULL_DAILY_ANALYSIS = f"""
WITH written AS (
    SELECT 'all_sites_report' AS report_name, domain, total_requests, 0 AS visitors
    FROM ({ALL_SITES_REPORT})
    UNION ALL
    SELECT 'visitors_report', domain, 0, visitors FROM ({VISITORS_REPORT})
    UNION ALL
    SELECT 'traffic_report', domain, total_requests, visitors
    FROM ({TRAFFIC_REPORT})
    WHERE EXISTS (WITH {SITE_LISTS} SELECT * FROM listed)
)
SELECT report_name,
       CASE WHEN count(w.total_requests) > 0 THEN 'written' ELSE 'no_data' END AS status,
       count(w.total_requests) AS n_rows, count(DISTINCT domain) AS n_domains,
       coalesce(sum(w.total_requests), 0)::BIGINT AS total_requests,
       coalesce(sum(visitors), 0)::BIGINT AS total_visitors
FROM (SELECT unnest(['all_sites_report', 'visitors_report', 'traffic_report']) AS report_name)
LEFT JOIN written w USING (report_name)
GROUP BY report_name
"""

FETCH_VISITORS = f"""
WITH {SITE_LISTS},
recorded AS (
    SELECT domain, http_status, body
    FROM visitor_responses
    WHERE period_kind = 'custom' AND page_filter IS NULL AND start_date = {DAY} AND end_date = {DAY}
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY {LATEST_CALL_ORDER}) = 1
)
SELECT domain, {DAY} AS start_date, {DAY} AS end_date, http_status, body,
       http_status IS NOT NULL AS answered
FROM (SELECT DISTINCT domain FROM listed)
LEFT JOIN recorded USING (domain)
"""

SITE_LIST = f"""
WITH {SITE_LISTS}
SELECT response_id, account_id, timezone('UTC', fetched_at) AS fetched_at,
       generate_subscripts(domains, 1)::INT AS place, unnest(domains) AS domain
FROM good_lists
"""

SITE_LIST_CHANGES = f"""
WITH {SITE_LISTS},
pairs AS (
    SELECT *,
           lag(domains) OVER (PARTITION BY account_id ORDER BY fetched_at, response_id) AS earlier
    FROM good_lists
    QUALIFY earlier IS NOT NULL
)
SELECT DISTINCT account_id, response_id, timezone('UTC', fetched_at) AS fetched_at, domain,
       CASE WHEN list_contains(domains, domain) THEN 'added' ELSE 'removed' END AS change_kind
FROM (SELECT *, unnest(list_concat(domains, earlier)) AS domain FROM pairs)
WHERE list_contains(domains, domain) <> list_contains(earlier, domain)
"""

DOMAIN_COVERAGE = f"""
WITH {DETAIL}, {SITE_LISTS},
domains AS (
    SELECT domain, bool_or(n > 0) AS in_warehouse, bool_or(n = 0) AS listed,
           sum(n)::BIGINT AS total_requests,
           regexp_replace(
               regexp_replace(
                   trim(lower(nfc_normalize(domain)), ' ' || chr(9) || chr(10) || chr(13)),
                   '^www[.]', ''),
               '[.]$', '') AS folded
    FROM (SELECT domain, total_requests AS n FROM domain_requests
          UNION ALL
          SELECT unnest(domains), 0 FROM good_lists)
    GROUP BY domain
),
matches AS (
    SELECT *, (SELECT min(o.domain)
               FROM domains o
               WHERE o.folded = d.folded
                 AND CASE WHEN d.listed THEN o.in_warehouse ELSE o.listed END) AS other
    FROM domains d
)
SELECT * EXCLUDE (other),
       CASE WHEN in_warehouse AND listed THEN 'exact'
            WHEN other IS NULL THEN 'none'
            ELSE 'spelling' END AS match_kind,
       CASE WHEN in_warehouse AND listed THEN domain ELSE other END AS matched_domain
FROM matches
"""

VISITOR_SERIES = f"""
WITH {DECODED_RESPONSES}
SELECT response_id, place::INT AS place, domain, page_filter,
       {parse_date_sql("left(item_date, 10)")} AS report_date, visitors
FROM answers
JOIN items USING (response_id)
WHERE good AND period_kind = 'custom'
"""

VISITORS_IN_PERIOD = f"""
WITH {DECODED_RESPONSES}
SELECT domain, start_date, end_date, CASE WHEN good THEN total ELSE 0 END AS visitors,
       good AS fetch_ok
FROM answers
WHERE period_kind = 'custom' AND page_filter IS NULL
QUALIFY row_number() OVER (PARTITION BY domain, start_date, end_date ORDER BY {LATEST_CALL_ORDER}) = 1
"""

VISITORS_ON_DAY = f"WITH {DECODED_RESPONSES} SELECT * FROM day_counts"


def _build_latest_items_ctes(call_filter: str) -> str:
    return f"""{DECODED_RESPONSES},
newest AS (
    SELECT *, {parse_date_sql("item_date")} AS report_date
    FROM answers
    JOIN items USING (response_id)
    WHERE good AND page_filter IS NULL AND report_date IS NOT NULL AND {call_filter}
    QUALIFY row_number() OVER (PARTITION BY domain, item_date ORDER BY {LATEST_CALL_ORDER}, place) = 1
)"""


VISITOR_ENGAGEMENT = f"""
WITH {_build_latest_items_ctes("period_kind = 'custom' AND metric_names = 'visitors,pageviews,bounce_rate'")}
SELECT domain, count(*) AS n_days, sum(n.visitors)::BIGINT AS visitors,
       coalesce(sum(n.pageviews), 0)::BIGINT AS pageviews,
       coalesce(sum(n.pageviews), 0) / nullif(sum(n.visitors), 0) AS views_per_visitor,
       sum(rate * n.visitors) / nullif(sum(n.visitors) FILTER (rate IS NOT NULL), 0) AS bounce_rate
FROM newest n
GROUP BY domain
"""

VISITORS_DAILY_UPSERT = f"""
WITH {_build_latest_items_ctes("true")}
SELECT domain, report_date, visitors, response_id, timezone('UTC', fetched_at) AS fetched_at
FROM newest
"""

VISITOR_SUMMARY = f"""
WITH {DECODED_RESPONSES}
SELECT report_date, count(*) AS n_domains, sum(visitors)::BIGINT AS total_visitors,
       avg(visitors) AS mean_visitors,
       count(*) FILTER (visitors = 0) AS n_zero, count(*) FILTER (visitors > 1000) AS n_over_1000,
       first(domain ORDER BY visitors DESC, domain) AS max_domain, max(visitors) AS max_visitors,
       first(domain ORDER BY visitors, domain) AS min_domain, min(visitors) AS min_visitors
FROM day_counts
GROUP BY report_date
"""

VISITOR_BANDS = f"""
WITH {DECODED_RESPONSES},
bands(band_no, band, low, high) AS (
    VALUES (1, '0 visitors', 0, 0), (2, '1 - 100', 1, 100), (3, '101 - 1K', 101, 1000),
           (4, '1K - 10K', 1001, 10000), (5, '10K+', 10001, 1e19)
)
SELECT report_date, band_no, band, count(*) FILTER (visitors BETWEEN low AND high) AS n_domains
FROM day_counts, bands
GROUP BY ALL
"""

TOP_VISITOR_DOMAINS = f"""
WITH {DECODED_RESPONSES}
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY visitors DESC, domain)::INT AS place,
       domain, visitors
FROM day_counts
QUALIFY place <= 10
"""

_TRAFFIC_CTES = f"""{DETAIL}, {DECODED_RESPONSES},
traffic AS (
    SELECT detail.*, visitors FROM detail LEFT JOIN daily_visitors USING (domain, report_date)
)"""

REQUESTS_WITH_VISITORS = f"WITH {_TRAFFIC_CTES} SELECT *, {RATIOS} FROM traffic"

TRAFFIC_SUMMARY = f"""
WITH {_TRAFFIC_CTES}
SELECT report_date, count(DISTINCT site_id) AS n_sites, count(DISTINCT domain) AS n_domains,
       count(*) - count(visitors) AS n_unmatched, sum(total_requests)::BIGINT AS total_requests,
       coalesce(sum(visitors), 0)::BIGINT AS total_visitors,
       coalesce(sum(visitors) FILTER (nth = 1), 0)::BIGINT AS visitors_once
FROM (SELECT *, row_number() OVER (PARTITION BY domain, report_date) AS nth FROM traffic)
GROUP BY report_date
"""


def build_period_traffic_sql(period: Period) -> str:
    """Build the query for requests per visitor by site and domain over a period."""
    return f"""
WITH {_TRAFFIC_CTES},
sums AS (
    SELECT site_id, domain, count(*) AS days_with_data,
           sum(t.total_requests)::BIGINT AS total_requests, count(t.visitors) AS matched_days,
           coalesce(sum(t.total_requests) FILTER (t.visitors IS NOT NULL), 0)::BIGINT
               AS matched_requests,
           coalesce(sum(t.visitors), 0)::BIGINT AS visitors
    FROM traffic t
    WHERE report_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'
    GROUP BY site_id, domain
)
SELECT *, matched_requests / nullif(visitors, 0) AS requests_per_visitor,
       visitors / nullif(matched_requests, 0) AS visitors_per_request
FROM sums
"""


PERIOD_TRAFFIC_REPORT = build_period_traffic_sql(LAST_30_DAYS)

TRAFFIC_RATIO_OUTLIERS = f"""
WITH {DETAIL}, {DECODED_RESPONSES},
days AS (
    SELECT *, total_requests / visitors AS requests_per_visitor
    FROM domain_requests
    JOIN daily_visitors USING (domain, report_date)
    WHERE visitors >= 100
),
norms AS (
    SELECT domain, median(requests_per_visitor) AS usual_ratio
    FROM days
    GROUP BY domain
    HAVING count(*) >= 7
)
SELECT *, CASE WHEN requests_per_visitor > usual_ratio THEN 'high' ELSE 'low' END AS direction
FROM days
JOIN norms USING (domain)
WHERE requests_per_visitor > 5 * usual_ratio OR requests_per_visitor < usual_ratio / 5
"""

MULTI_DAY_TRAFFIC_REPORT = f"""
WITH {DETAIL}, {SITE_LISTS}, {DECODED_RESPONSES},
chosen AS (
    SELECT d.domain, report_date, response_id
    FROM (SELECT domain, {explode_days_sql(LAST_30_DAYS)} AS report_date FROM listed) d
    LEFT JOIN (SELECT * FROM answers
               WHERE good AND period_kind = 'custom' AND page_filter IS NULL) a
        ON a.domain = d.domain AND report_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY d.domain, report_date ORDER BY {LATEST_CALL_ORDER}) = 1
),
counts AS (
    SELECT domain, report_date,
           coalesce(sum(visitors) FILTER (starts_with(item_date, report_date::VARCHAR)), 0)::BIGINT
               AS visitors
    FROM chosen
    LEFT JOIN items USING (response_id)
    GROUP BY domain, report_date
)
SELECT detail.*, visitors, {RATIOS}
FROM detail
LEFT JOIN counts USING (domain, report_date)
WHERE report_date BETWEEN DATE '{LAST_30_DAYS.start}' AND DATE '{LAST_30_DAYS.end}'
"""

VISITOR_REFETCH_PLAN = f"""
WITH {SITE_LISTS}, {DECODED_RESPONSES},
lists_of_days AS (
    SELECT day, domains
    FROM (SELECT {explode_days_sql(HISTORY)} AS day)
    JOIN good_lists ON timezone({ZONE}, fetched_at) < day + 2
    QUALIFY row_number() OVER (PARTITION BY day, account_id ORDER BY {LATEST_CALL_ORDER}) = 1
),
calls AS (SELECT * FROM answers WHERE page_filter IS NULL),
open_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY domain ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT * FROM (SELECT day, unnest(domains) AS domain FROM lists_of_days)) d
    WHERE NOT EXISTS (
        SELECT * FROM calls c
        WHERE good AND c.domain = d.domain AND day BETWEEN start_date AND end_date)
),
runs AS (
    SELECT domain, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
    FROM open_days
    GROUP BY domain, run
)
SELECT r.*, count(response_id) AS n_failed_calls,
       first(http_status ORDER BY {LATEST_CALL_ORDER}) AS last_http_status
FROM runs r
LEFT JOIN (SELECT * FROM calls WHERE start_date <= end_date) c
    ON c.domain = r.domain AND start_date <= r.last_day AND end_date >= r.first_day
GROUP BY ALL
"""
