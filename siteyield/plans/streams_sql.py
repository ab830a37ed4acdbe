"""DuckDB reference queries for the final results of ``plans.streams``."""

from siteyield.plans.defaults import CHECK_DAYS, TODAY
from siteyield.plans.shared_sql import (
    DECODED_RESPONSES,
    AS_OF,
    COST_ROWS,
    DETAIL,
    RATIOS,
    REVENUE_ROWS,
    ROUNDED_MONEY_COLUMNS,
    SITE_DAYS,
    ZONE,
    domain_label_sql,
    explode_days_sql,
)

ALL_ALERTS = f"""
WITH {SITE_DAYS}
SELECT report_date, site_id, {domain_label_sql(1)} AS domain, {ROUNDED_MONEY_COLUMNS}
FROM site_days d
WHERE alerts
"""

INTRADAY_WARNINGS = f"""
WITH {AS_OF}
SELECT site_id, report_date, cost_second AS warned_at, cost_so_far, revenue_so_far
FROM as_of
WHERE site_id <> 0 AND cost_so_far > 0 AND revenue_so_far <= 1
  AND hour(timezone({ZONE}, timezone('UTC', cost_second))) >= 12
QUALIFY cost_second = min(cost_second) OVER (PARTITION BY site_id, report_date)
"""

CURRENT_REVENUE = f"""
WITH {REVENUE_ROWS}
SELECT site_id, report_date, revenue_second AS snapshot_second,
       count(*) FILTER (sec = revenue_second) AS n_rows, revenue,
       count(*) FILTER (sec < revenue_second) AS n_superseded
FROM daily_revenue
JOIN revenue_rows USING (site_id, report_date)
GROUP BY ALL
"""

COST_FEED_SILENCES = f"""
WITH {COST_ROWS},
steps AS (
    SELECT site_id, sec AS last_seen,
           lead(sec) OVER (PARTITION BY site_id ORDER BY sec) AS resumed_at
    FROM cost_snapshots
)
SELECT *, date_diff('second', last_seen,
                    coalesce(resumed_at, timezone('UTC', timezone({ZONE}, TIMESTAMP '{TODAY}'))))
              AS silent_seconds
FROM steps
WHERE silent_seconds > 86400
"""

LATE_REQUEST_TOTALS = f"""
SELECT site_id, report_date, domain, sum(ad_exchange_total_requests)::BIGINT AS total_requests,
       coalesce(sum(ad_exchange_total_requests)
                    FILTER (timezone({ZONE}, loaded_at) >= report_date + INTERVAL 33 HOURS),
                0)::BIGINT AS late_requests
FROM ad_requests
WHERE ad_exchange_total_requests > 0 AND report_date IS NOT NULL
GROUP BY ALL
"""

TRAFFIC_RATIOS = f"""
WITH {DETAIL}, {DECODED_RESPONSES}
SELECT *, {RATIOS} FROM domain_requests JOIN daily_visitors USING (domain, report_date)
"""

RESPONSE_VERDICTS = f"""
WITH {DECODED_RESPONSES}
SELECT response_id, domain, verdict,
       CASE WHEN good THEN n_items::INT END AS n_items, CASE WHEN good THEN total END AS visitors
FROM answers
"""

FETCH_HEALTH = """
WITH calls AS (SELECT DISTINCT response_id, fetched_at, http_status FROM visitor_responses)
SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', fetched_at)) - to_minutes(back)
           AS window_start,
       count(*) AS n_calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (http_status IN (401, 403)) AS n_denied,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_unanswered,
       n_failed / n_calls AS failure_rate
FROM calls, (SELECT unnest([0, 15, 30, 45]) AS back)
GROUP BY window_start
"""

ALERT_NOTICES = f"""
WITH {COST_ROWS}, {REVENUE_ROWS},
seen_rows AS (
    SELECT *
    FROM (SELECT 'cost' AS feed, site_id, report_date, sec, amount, loaded_at FROM cost_rows
          UNION ALL
          SELECT 'revenue', site_id, report_date, sec, amount, loaded_at FROM revenue_rows)
    JOIN (SELECT {explode_days_sql(CHECK_DAYS)} AS notice_date)
        ON report_date < notice_date
       AND timezone({ZONE}, loaded_at) < notice_date + INTERVAL 9 HOURS
    QUALIFY sec = max(sec) OVER (PARTITION BY notice_date, feed, site_id, report_date)
),
judged AS (
    SELECT notice_date, report_date, site_id,
           coalesce(sum(amount) FILTER (feed = 'cost'), 0) AS cost,
           coalesce(sum(amount) FILTER (feed = 'revenue'), 0) / 1e6 AS revenue,
           site_id <> 0 AND cost > 0 AND revenue <= 1 AS alerts
    FROM seen_rows
    GROUP BY notice_date, report_date, site_id
)
SELECT notice_date, report_date, site_id,
       CASE WHEN alerts THEN 'raised' ELSE 'withdrawn' END AS notice_kind, cost, revenue
FROM judged
QUALIFY alerts <> lag(alerts, 1, false) OVER (
    PARTITION BY site_id, report_date ORDER BY notice_date)
"""
