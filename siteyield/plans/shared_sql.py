"""Common table expressions shared by the DuckDB reference queries.

The queries implement each rule in the simplest way, such as a join on the maximum snapshot second
or a self-join over all row pairs, so they validate the Spark plans independently instead of
duplicating their logic. Timestamps are returned in UTC.
"""

from siteyield.plans.defaults import REPORT_DAY
from siteyield.settings import DEFAULT_TIMEZONE, Period

ZONE = f"'{DEFAULT_TIMEZONE}'"
DAY = f"DATE '{REPORT_DAY}'"

ROUNDED_MONEY_COLUMNS = """round_even(cost * 100, 0) / 100 AS cost,
       round_even(revenue * 1e6, 0) / 1e6 AS revenue"""

COST_ROWS = f"""
cost_rows AS (
    SELECT *,
           timezone({ZONE}, snapshot_ts)::DATE AS report_date,
           date_trunc('second', timezone('UTC', snapshot_ts)) AS sec,
           CASE WHEN isfinite(metrics_cost) THEN metrics_cost ELSE 0 END AS amount
    FROM ad_costs
    WHERE site_id IS NOT NULL AND snapshot_ts IS NOT NULL
),
cost_snapshots AS (
    SELECT site_id, report_date, sec, sum(amount) AS total FROM cost_rows GROUP BY ALL
),
last_cost_rows AS (
    SELECT *
    FROM cost_rows
    JOIN (SELECT site_id, report_date, max(sec) AS sec FROM cost_rows GROUP BY ALL)
        USING (site_id, report_date, sec)
),
daily_cost AS (
    SELECT site_id, report_date, sum(amount) AS cost FROM last_cost_rows GROUP BY ALL
)"""

REVENUE_ROWS = """
revenue_rows AS (
    SELECT *,
           date_trunc('second', timezone('UTC', snapshot_ts)) AS sec,
           CASE WHEN isfinite(ad_exchange_line_item_level_revenue)
                THEN ad_exchange_line_item_level_revenue ELSE 0 END AS amount
    FROM ad_revenue
),
revenue_snapshots AS (
    SELECT site_id, report_date, sec, sum(amount) / 1e6 AS total FROM revenue_rows GROUP BY ALL
),
last_revenue_rows AS (
    SELECT *
    FROM revenue_rows
    JOIN (SELECT site_id, report_date, max(sec) AS sec FROM revenue_rows GROUP BY ALL)
        USING (site_id, report_date, sec)
),
daily_revenue AS (
    SELECT site_id, report_date, sec AS revenue_second,
           sum(amount) / 1e6 AS revenue, max(domain) AS last_domain
    FROM last_revenue_rows
    GROUP BY ALL
)"""

SITE_DAYS = f"""{COST_ROWS}, {REVENUE_ROWS},
site_days AS (
    SELECT site_id, report_date, last_domain, revenue_second,
           c.cost IS NOT NULL AS has_cost_rows, r.revenue IS NOT NULL AS has_revenue_rows,
           coalesce(c.cost, 0) AS cost, coalesce(r.revenue, 0) AS revenue,
           site_id <> 0 AND coalesce(c.cost, 0) > 0 AND coalesce(r.revenue, 0) <= 1 AS alerts
    FROM daily_cost c
    FULL JOIN daily_revenue r USING (site_id, report_date)
)"""

AS_OF = f"""{COST_ROWS}, {REVENUE_ROWS},
as_of AS (
    SELECT c.site_id, c.report_date, c.sec AS cost_second, c.total AS cost_so_far,
           r.sec AS revenue_second, coalesce(r.total, 0) AS revenue_so_far
    FROM cost_snapshots c
    LEFT JOIN revenue_snapshots r
        ON r.site_id = c.site_id AND r.report_date = c.report_date AND r.sec <= c.sec
    QUALIFY row_number() OVER (PARTITION BY c.site_id, c.sec ORDER BY r.sec DESC) = 1
)"""


def domain_label_sql(lookback_days: int | str) -> str:
    """Build the domain label expression for a ``site_days`` row aliased as ``d``."""
    return f"""coalesce(
        d.last_domain,
        (SELECT r.domain
         FROM revenue_rows r
         WHERE r.site_id = d.site_id AND r.domain IS NOT NULL
           AND r.report_date <= d.report_date AND d.report_date - r.report_date < {lookback_days}
         ORDER BY r.sec DESC, r.domain DESC
         LIMIT 1),
        'unknown')"""


DETAIL = """
detail AS (
    SELECT site_id, report_date, domain, sum(ad_exchange_total_requests)::BIGINT AS total_requests
    FROM ad_requests
    WHERE ad_exchange_total_requests > 0 AND report_date IS NOT NULL
    GROUP BY ALL
),
site_requests AS (
    SELECT site_id, report_date, sum(total_requests)::BIGINT AS total_requests
    FROM detail
    WHERE site_id IS NOT NULL
    GROUP BY ALL
),
domain_requests AS (
    SELECT domain, report_date, sum(total_requests)::BIGINT AS total_requests
    FROM detail
    WHERE domain IS NOT NULL
    GROUP BY ALL
)"""

REQUEST_VOLUME_ORDER = "total_requests DESC, site_id NULLS LAST, domain NULLS LAST"

SITE_LISTS = f"""
list_bodies AS (
    SELECT DISTINCT response_id, account_id, fetched_at,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc
    FROM site_list_responses
    WHERE http_status = 200
),
list_elements AS (
    SELECT *, json_extract(doc, '$[*]') AS sites FROM list_bodies WHERE json_type(doc) = 'ARRAY'
),
good_lists AS (
    SELECT response_id, account_id, fetched_at,
           [json_extract_string(site, '$.domain') FOR site IN sites] AS domains
    FROM list_elements
    WHERE len([1 FOR site IN sites IF json_type(site, '$.domain') = 'VARCHAR']) = len(sites)
),
current_lists AS (
    SELECT *
    FROM good_lists
    WHERE timezone({ZONE}, fetched_at) < {DAY} + 2
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
listed AS (
    SELECT generate_subscripts(domains, 1) AS place, unnest(domains) AS domain FROM current_lists
)"""

LATEST_CALL_ORDER = "fetched_at DESC, response_id DESC"

DECODED_RESPONSES = f"""
bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM visitor_responses
),
raw_items AS (
    SELECT response_id, generate_subscripts(list, 1) AS place, unnest(list) AS item
    FROM (SELECT response_id, json_extract(doc, '$.results[*]') AS list FROM bodies)
),
items AS (
    SELECT response_id, place,
           json_type(item, '$.date') IS NOT NULL AS has_date,
           CASE WHEN json_type(item, '$.date') = 'VARCHAR'
                THEN json_extract_string(item, '$.date') END AS item_date,
           CASE WHEN json_type(item, '$.visitors') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.visitors') AS BIGINT) END AS visitors,
           CASE WHEN json_type(item, '$.pageviews') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.pageviews') AS BIGINT) END AS pageviews,
           CASE WHEN json_type(item, '$.bounce_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(item, '$.bounce_rate') AS DOUBLE) END AS rate
    FROM raw_items
),
answers AS (
    SELECT bodies.*,
           coalesce(http_status = 200 AND json_type(doc) = 'OBJECT'
                    AND coalesce(json_type(doc, '$.results'), 'ARRAY') = 'ARRAY',
                    false) AS readable,
           readable AND coalesce(typed, true) AS good,
           CASE WHEN good THEN 'good'
                WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_json'
                ELSE 'bad_shape' END AS verdict,
           coalesce(n, 0) AS n_items,
           TRY_CAST(coalesce(total, 0) AS BIGINT) AS total
    FROM bodies
    LEFT JOIN (
        SELECT response_id, count(*) AS n, sum(visitors) AS total,
               bool_and(item_date IS NOT NULL AND visitors IS NOT NULL) AS typed
        FROM items
        GROUP BY ALL
    ) USING (response_id)
),
daily_visitors AS (
    SELECT domain, start_date AS report_date, total AS visitors
    FROM answers
    WHERE good AND period_kind = 'custom' AND page_filter IS NULL AND start_date = end_date
    QUALIFY row_number() OVER (PARTITION BY domain, start_date ORDER BY {LATEST_CALL_ORDER}) = 1
),
day_calls AS (
    SELECT *
    FROM answers
    WHERE period_kind = 'day' AND page_filter IS NULL
    QUALIFY row_number() OVER (PARTITION BY domain, start_date ORDER BY {LATEST_CALL_ORDER}) = 1
),
day_reads AS (
    SELECT domain, start_date AS report_date,
           CASE WHEN NOT readable THEN NULL
                WHEN place IS NULL THEN 0
                WHEN has_date THEN visitors END AS found
    FROM day_calls c
    LEFT JOIN items i
        ON i.response_id = c.response_id AND (NOT has_date OR item_date = start_date::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY place) = 1
),
day_counts AS (
    SELECT domain, report_date, coalesce(found, 0) AS visitors, found IS NOT NULL AS fetch_ok
    FROM day_reads
)"""


def explode_days_sql(period: Period) -> str:
    """Build an expression that generates one row per day in ``period``."""
    bounds = f"DATE '{period.start}', DATE '{period.end}'"
    return f"unnest(generate_series({bounds}, INTERVAL 1 DAY))::DATE"


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses ``expr`` as a strict ``YYYY-MM-DD`` date, or yields NULL."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


RATIOS = """total_requests / nullif(visitors, 0) AS requests_per_visitor,
       visitors / total_requests AS visitors_per_request"""

FEED_ROWS = f"""
raw_feed_rows AS (
    SELECT 'ad_revenue' AS table_name, site_id, report_date,
           ad_exchange_line_item_level_revenue AS raw
    FROM ad_revenue
    UNION ALL
    SELECT 'ad_costs', site_id, timezone({ZONE}, snapshot_ts)::DATE, metrics_cost FROM ad_costs
    UNION ALL
    SELECT 'ad_requests', site_id, report_date, ad_exchange_total_requests FROM ad_requests
),
feed_rows AS (
    SELECT table_name, site_id, report_date, CASE WHEN isfinite(raw) THEN raw END AS measure
    FROM raw_feed_rows
)"""
