"""DuckDB reference queries for ``plans.money``."""

from siteyield.plans.defaults import HISTORY, LAST_30_DAYS
from siteyield.plans.shared_sql import (
    DECODED_RESPONSES,
    AS_OF,
    COST_ROWS,
    DETAIL,
    REVENUE_ROWS,
    SITE_DAYS,
    ZONE,
)
from siteyield.settings import Period

_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

CONFORM_COST_ROWS = f"""
WITH {COST_ROWS}
SELECT site_id, campaign_id, sec AS snapshot_second,
       strftime(timezone({ZONE}, snapshot_ts), {_TIMESTAMP_FORMAT}) AS local_time,
       report_date, strftime(report_date, '%Y%m%d') AS day_key,
       CASE WHEN isfinite(metrics_cost) THEN metrics_cost END AS cost
FROM cost_rows
"""

LATEST_SNAPSHOT_ROWS = f"""
WITH {REVENUE_ROWS}
SELECT site_id, report_date, timezone('UTC', snapshot_ts) AS snapshot_ts, domain, ad_unit_id,
       CASE WHEN isfinite(ad_exchange_line_item_level_revenue) THEN amount END AS revenue_micros,
       impressions
FROM last_revenue_rows
"""

LATEST_TIMESTAMPS = f"""
WITH {COST_ROWS}, {REVENUE_ROWS},
c AS (SELECT site_id, report_date, max(snapshot_ts) AS ts, max(sec) AS sec
      FROM cost_rows GROUP BY ALL),
r AS (SELECT site_id, report_date, max(snapshot_ts) AS ts, max(sec) AS sec
      FROM revenue_rows GROUP BY ALL)
SELECT site_id, report_date,
       strftime(timezone({ZONE}, c.ts), {_TIMESTAMP_FORMAT}) AS last_cost_time,
       strftime(timezone({ZONE}, r.ts), {_TIMESTAMP_FORMAT}) AS last_revenue_time,
       date_diff('second', c.sec, r.sec) AS gap_seconds
FROM c
FULL JOIN r USING (site_id, report_date)
"""

LATEST_REVENUE = f"""
WITH {REVENUE_ROWS} SELECT site_id, report_date, last_domain AS domain, revenue FROM daily_revenue
"""

LATEST_COST = f"WITH {COST_ROWS} SELECT * FROM daily_cost WHERE cost > 0"

RECENT_DOMAIN = f"""
WITH {REVENUE_ROWS},
days AS (
    SELECT unnest(generate_series(DATE '{HISTORY.start}', DATE '{HISTORY.end}',
                                  INTERVAL 1 DAY))::DATE AS as_of
)
SELECT site_id, as_of AS report_date, domain, sec AS seen_at
FROM days
JOIN revenue_rows r ON r.report_date BETWEEN as_of - 6 AND as_of
WHERE domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, as_of ORDER BY sec DESC, domain DESC) = 1
"""

ALL_SNAPSHOT_TOTALS = f"""
WITH {COST_ROWS}, {REVENUE_ROWS}
SELECT feed, site_id, report_date, count(*) AS n_snapshots, sum(total) AS all_total,
       arg_max(total, sec) AS last_total,
       CASE WHEN last_total > 0 THEN all_total / last_total END AS overcount
FROM (SELECT 'cost' AS feed, * FROM cost_snapshots
      UNION ALL
      SELECT 'revenue', * FROM revenue_snapshots)
GROUP BY feed, site_id, report_date
"""

INTRADAY_SPEND = f"""
WITH {COST_ROWS}
SELECT c.site_id, c.report_date, c.sec AS snapshot_second, c.total AS cost_so_far,
       round_even((c.total - coalesce(p.total, 0)) * 1e6, 0) / 1e6 AS spent,
       date_diff('second',
                 coalesce(p.sec, timezone('UTC', timezone({ZONE}, c.report_date::TIMESTAMP))),
                 c.sec) AS elapsed_seconds
FROM cost_snapshots c
LEFT JOIN cost_snapshots p
    ON p.site_id = c.site_id AND p.report_date = c.report_date AND p.sec < c.sec
QUALIFY row_number() OVER (PARTITION BY c.site_id, c.sec ORDER BY p.sec DESC) = 1
"""

COST_REVENUE_AS_OF = f"WITH {AS_OF} SELECT * FROM as_of"

REVENUE_RESTATEMENTS = f"""
WITH {REVENUE_ROWS},
pulls AS (
    SELECT *, timezone({ZONE}, timezone('UTC', sec))::DATE - report_date AS delay
    FROM revenue_snapshots
)
SELECT site_id, report_date,
       count(*) FILTER (delay > 0) AS n_restatements,
       coalesce(arg_max(total, sec) FILTER (delay <= 0), 0) AS closing_revenue,
       arg_max(total, sec) FILTER (delay > 0) AS final_revenue,
       (arg_max(delay, sec) FILTER (delay > 0))::INT AS days_later,
       round_even((final_revenue - closing_revenue) * 1e6, 0) / 1e6 AS revision,
       (closing_revenue <= 1) <> (final_revenue <= 1) AS crossed_threshold
FROM pulls
GROUP BY site_id, report_date
HAVING n_restatements > 0
"""

COST_SNAPSHOT_UPSERT = f"""
WITH {COST_ROWS}
SELECT site_id, report_date, sec AS snapshot_second, count(*) AS n_rows, sum(amount) AS cost
FROM last_cost_rows
GROUP BY ALL
"""

SITE_PROFIT_DAILY = f"""
WITH {SITE_DAYS}
SELECT site_id, report_date, has_cost_rows, has_revenue_rows, cost, revenue,
       round_even((revenue - cost) * 1e6, 0) / 1e6 AS profit,
       CASE WHEN cost > 0 THEN revenue / cost END AS return_on_spend
FROM site_days
"""

_PERIOD_START = """CASE grain WHEN 'day' THEN report_date
                  WHEN 'week' THEN date_trunc('week', report_date)::DATE
                  WHEN 'month' THEN date_trunc('month', report_date)::DATE END"""

PROFIT_DASHBOARD_ROLLUP = f"""
WITH {SITE_DAYS}
SELECT grain, {_PERIOD_START} AS period_start,
       count(DISTINCT site_id) AS n_sites,
       count(DISTINCT site_id) FILTER (alerts) AS n_alerting_sites,
       sum(d.cost) AS cost, sum(d.revenue) AS revenue,
       coalesce(sum(d.cost) FILTER (alerts), 0) AS alert_cost
FROM site_days d, (SELECT unnest(['day', 'week', 'month', 'all']) AS grain)
GROUP BY ALL
"""


def build_unit_economics_sql(period: Period) -> str:
    """Build the query for each site's cost and revenue per visitor over ``period``."""
    return f"""
WITH {SITE_DAYS}, {DETAIL}, {DECODED_RESPONSES},
shares AS (
    SELECT site_id, report_date, total_requests,
           visitors::DOUBLE * total_requests
               / sum(total_requests) OVER (PARTITION BY domain, report_date) AS visitors
    FROM detail
    LEFT JOIN daily_visitors USING (domain, report_date)
    WHERE site_id IS NOT NULL
),
sums AS (
    SELECT site_id, coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(total_requests), 0)::BIGINT AS total_requests,
           coalesce(sum(visitors), 0) AS visitors
    FROM (SELECT * FROM site_days UNION ALL BY NAME SELECT * FROM shares)
    WHERE report_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'
    GROUP BY site_id
)
SELECT *, cost / nullif(visitors, 0) AS cost_per_visitor,
       revenue / nullif(visitors, 0) AS revenue_per_visitor,
       1000 * revenue / nullif(total_requests, 0) AS revenue_per_1000_requests
FROM sums
"""


SITE_UNIT_ECONOMICS = build_unit_economics_sql(LAST_30_DAYS)

AD_UNIT_YIELD = f"""
WITH {REVENUE_ROWS},
shown AS (
    SELECT site_id, ad_unit_id, sum(amount) / 1e6 AS earned, sum(impressions) AS n_shown
    FROM last_revenue_rows
    GROUP BY ALL
),
asked AS (
    SELECT site_id, ad_unit_id, sum(ad_exchange_total_requests) AS n_asked
    FROM ad_requests
    WHERE ad_exchange_total_requests > 0 AND report_date IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, ad_unit_id, coalesce(earned, 0) AS revenue,
       coalesce(n_shown, 0)::BIGINT AS impressions, coalesce(n_asked, 0)::BIGINT AS total_requests,
       CASE WHEN total_requests > 0 THEN impressions / total_requests END AS fill_rate,
       CASE WHEN impressions > 0 THEN 1000 * revenue / impressions END AS ecpm
FROM shown
FULL JOIN asked USING (site_id, ad_unit_id)
WHERE site_id IS NOT NULL AND ad_unit_id IS NOT NULL
"""

EXACT_ACTIVE_COUNTS = f"""
WITH {REVENUE_ROWS}
SELECT grain, {_PERIOD_START} AS period_start, count(*) AS n_rows,
       count(DISTINCT site_id) AS sites, count(DISTINCT domain) AS domains,
       count(DISTINCT ad_unit_id) AS ad_units
FROM revenue_rows, (SELECT unnest(['day', 'week', 'all']) AS grain)
WHERE amount > 0
GROUP BY ALL
"""
