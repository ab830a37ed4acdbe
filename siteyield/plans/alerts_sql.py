"""DuckDB reference SQL for the queries in ``plans.alerts``."""

from siteyield.plans.defaults import HISTORY
from siteyield.plans.money_sql import build_unit_economics_sql
from siteyield.plans.shared_sql import (
    DAY,
    DETAIL,
    ROUNDED_MONEY_COLUMNS,
    SITE_DAYS,
    ZONE,
    domain_label_sql,
)
from siteyield.plans.visitors_sql import build_period_traffic_sql
from siteyield.plans.volume_sql import REQUEST_DROP_ALERTS
from siteyield.settings import PERIOD_DAYS, Period

LOW_REVENUE_ALERT = f"""
WITH {SITE_DAYS}
SELECT site_id, {domain_label_sql(1)} AS domain, {ROUNDED_MONEY_COLUMNS}
FROM site_days d
WHERE alerts AND report_date = {DAY}
"""

_DIAGNOSTIC_CTES = f"""{SITE_DAYS},
spent AS (
    SELECT site_id, report_date, sum(amount) AS total FROM cost_rows GROUP BY ALL HAVING total > 0
),
earned AS (SELECT site_id, report_date, sum(amount) / 1e6 AS total FROM revenue_rows GROUP BY ALL),
candidates AS (
    SELECT 'top_spenders' AS list_name, *, -1 AS direction FROM spent
    UNION ALL
    SELECT 'lowest_earners', *, 1 FROM earned WHERE total <= 1
    UNION ALL
    SELECT 'spend_without_revenue', *, -1 FROM spent ANTI JOIN earned USING (site_id, report_date)
),
lists AS (
    SELECT list_name, report_date,
           row_number() OVER (PARTITION BY list_name, report_date
                              ORDER BY direction * round(total, 6), site_id)::INT AS place,
           site_id, total AS amount
    FROM candidates
    QUALIFY place <= 10
)"""

ALERT_DIAGNOSTICS = f"""
WITH {_DIAGNOSTIC_CTES} SELECT list_name, place, site_id, amount FROM lists WHERE report_date = {DAY}
"""

TOP_SPENDERS = f"""
WITH {_DIAGNOSTIC_CTES} SELECT * EXCLUDE (list_name) FROM lists WHERE list_name = 'top_spenders'
"""

LOWEST_EARNERS = f"""
WITH {_DIAGNOSTIC_CTES} SELECT * EXCLUDE (list_name) FROM lists WHERE list_name = 'lowest_earners'
"""

SPEND_WITHOUT_REVENUE = f"""
WITH {_DIAGNOSTIC_CTES}
SELECT site_id, report_date, total AS total_cost,
       (SELECT max(e.report_date)
        FROM earned e
        WHERE e.site_id = c.site_id AND e.report_date < c.report_date) AS last_revenue_date
FROM candidates c
WHERE list_name = 'spend_without_revenue'
"""

ALERT_MESSAGE_FACTS = f"""
WITH {SITE_DAYS}
SELECT report_date, count(*) AS n_sites,
       array_to_string(list(site_id ORDER BY round(revenue, 6), round(cost, 6) DESC, site_id)[:50],
                       ',') AS preview_site_ids,
       '' AS content, 15158332 AS color
FROM site_days
WHERE alerts
GROUP BY report_date
"""

REQUESTED_ALERT_RUNS = f"""
WITH {SITE_DAYS},
runs AS (
    SELECT run_id, timezone({ZONE}, started_at)::DATE - 1 AS report_date,
           CASE WHEN NOT isnan(max_revenue) THEN max_revenue ELSE 1 END AS threshold,
           coalesce(lookback_days, 1) AS lookback,
           coalesce(exclude_site_zero, true) AS without_zero,
           coalesce(destination, '') <> '' AND test_mode IS NOT TRUE AS notify
    FROM alert_runs
)
SELECT run_id, report_date, site_id, {domain_label_sql("d.lookback")} AS domain, {ROUNDED_MONEY_COLUMNS}, notify
FROM (SELECT * FROM runs JOIN site_days USING (report_date)) d
WHERE d.cost > 0 AND d.revenue <= threshold AND NOT (without_zero AND site_id = 0)
"""

ALERT_BACKFILL = f"""
WITH {SITE_DAYS}
SELECT report_date, site_id, {domain_label_sql(7)} AS domain, {ROUNDED_MONEY_COLUMNS}
FROM site_days d
WHERE alerts
"""

ALERT_STREAKS = f"""
WITH {SITE_DAYS},
alerting AS (SELECT * FROM site_days WHERE alerts),
starts AS (
    SELECT a.site_id, a.report_date AS first_day
    FROM alerting a
    ANTI JOIN alerting b ON b.site_id = a.site_id AND b.report_date = a.report_date - 1
),
dated AS (
    SELECT *, (SELECT max(s.first_day)
               FROM starts s
               WHERE s.site_id = a.site_id AND s.first_day <= a.report_date) AS first_day
    FROM alerting a
)
SELECT site_id, first_day, max(report_date) AS last_day, count(*) AS n_days,
       sum(cost) AS cost, sum(revenue) AS revenue
FROM dated
GROUP BY ALL
"""

ALERT_CHANGES = f"""
WITH {SITE_DAYS},
after_alert AS (
    SELECT site_id, report_date + 1 AS report_date, true AS alerted FROM site_days WHERE alerts
)
SELECT report_date, site_id,
       CASE WHEN alerts THEN 'new'
            WHEN d.cost > 0 THEN 'revenue_back'
            ELSE 'spend_stopped' END AS change_kind,
       coalesce(d.cost, 0) AS cost, coalesce(d.revenue, 0) AS revenue
FROM site_days d
FULL JOIN after_alert USING (site_id, report_date)
WHERE coalesce(alerts, false) <> coalesce(alerted, false)
  AND report_date > DATE '{HISTORY.start}' AND report_date <= DATE '{HISTORY.end}'
"""

ALERT_LATE_DATA_REVISIONS = f"""
WITH {SITE_DAYS},
seen_rows AS (
    SELECT *
    FROM (SELECT 'cost' AS feed, site_id, report_date, sec, amount, loaded_at FROM cost_rows
          UNION ALL
          SELECT 'revenue', site_id, report_date, sec, amount, loaded_at FROM revenue_rows)
    WHERE timezone({ZONE}, loaded_at) < report_date + INTERVAL 33 HOURS
    QUALIFY sec = max(sec) OVER (PARTITION BY feed, site_id, report_date)
),
seen AS (
    SELECT site_id, report_date,
           sum(amount) FILTER (feed = 'cost') AS spent,
           sum(amount) FILTER (feed = 'revenue') / 1e6 AS earned
    FROM seen_rows
    GROUP BY ALL
),
views AS (
    SELECT *, coalesce(spent, 0) AS seen_cost, coalesce(earned, 0) AS seen_revenue,
           site_id <> 0 AND seen_cost > 0 AND seen_revenue <= 1 AS alerted
    FROM site_days
    LEFT JOIN seen USING (site_id, report_date)
)
SELECT report_date, site_id,
       CASE WHEN NOT alerted THEN 'missed' WHEN alerts THEN 'confirmed' ELSE 'withdrawn' END
           AS outcome,
       seen_cost, seen_revenue, cost AS final_cost, revenue AS final_revenue
FROM views
WHERE alerted OR alerts
"""

ALERT_THRESHOLD_SWEEP = f"""
WITH {SITE_DAYS},
spending AS (SELECT * FROM site_days WHERE site_id <> 0 AND cost > 0)
SELECT max_revenue, count(site_id) AS n_alerts, count(DISTINCT site_id) AS n_sites,
       count(*) FILTER (round(cost, 6) > round(revenue, 6)) AS n_losing,
       coalesce(sum(cost), 0) AS alert_cost,
       coalesce(sum(cost), 0) / (SELECT sum(cost) FROM spending) AS cost_share
FROM (SELECT unnest([0, 0.5, 1, 2, 5, 10, 50]::DOUBLE[]) AS max_revenue)
LEFT JOIN spending ON revenue <= max_revenue
GROUP BY max_revenue
"""

ALERT_CAUSES = f"""
WITH {SITE_DAYS}, {DETAIL}
SELECT report_date, site_id, cost, revenue, coalesce(q.total_requests, 0) AS total_requests,
       CASE WHEN q.total_requests IS NULL THEN 'no_requests'
            WHEN NOT has_revenue_rows THEN 'no_revenue_rows'
            WHEN q.total_requests < 1000 THEN 'low_traffic'
            ELSE 'low_yield' END AS cause
FROM site_days
LEFT JOIN site_requests q USING (site_id, report_date)
WHERE alerts
"""

CAMPAIGN_WASTED_SPEND = f"""
WITH {SITE_DAYS}
SELECT site_id, campaign_id,
       first(c.campaign_name ORDER BY sec DESC, c.campaign_name DESC)
           FILTER (c.campaign_name IS NOT NULL) AS campaign_name,
       count(DISTINCT report_date) FILTER (alerts) AS n_alert_days,
       sum(amount) FILTER (alerts) AS wasted_cost,
       sum(amount) AS total_cost
FROM last_cost_rows c
JOIN site_days USING (site_id, report_date)
GROUP BY site_id, campaign_id
HAVING bool_or(alerts)
"""

_REVIEW_PERIOD = Period.of(HISTORY.end).with_lookback(PERIOD_DAYS)

DAILY_SITE_REVIEW = f"""
SELECT report_date, site_id, change_kind, share_left,
       e.cost AS period_cost, e.revenue AS period_revenue,
       cost_per_visitor, revenue_per_visitor, requests_per_visitor
FROM ({ALERT_CHANGES})
FULL JOIN ({REQUEST_DROP_ALERTS}) USING (site_id, report_date)
LEFT JOIN ({build_unit_economics_sql(_REVIEW_PERIOD)}) e USING (site_id)
LEFT JOIN (
    SELECT site_id, sum(matched_requests) / nullif(sum(visitors), 0) AS requests_per_visitor
    FROM ({build_period_traffic_sql(_REVIEW_PERIOD)})
    GROUP BY site_id
) USING (site_id)
WHERE report_date = DATE '{_REVIEW_PERIOD.end}'
"""
