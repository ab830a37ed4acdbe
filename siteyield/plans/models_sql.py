"""DuckDB reference queries for the rows scored by ``plans.models`` and their observed values."""

from siteyield.plans.defaults import TRAINING_CUTOFF
from siteyield.plans.shared_sql import DETAIL, REVENUE_ROWS, SITE_DAYS

_TRAINING_CUTOFF_SQL = f"DATE '{TRAINING_CUTOFF}'"

SITE_REQUESTS = f"WITH {DETAIL} SELECT * FROM site_requests WHERE site_id <> 0"

NEXT_DAY_OUTCOMES = f"""
WITH {SITE_DAYS}
SELECT d.site_id, d.report_date, d.alerts AS alerts_today,
       coalesce(n.alerts, false) AS alerts_next_day
FROM site_days d
LEFT JOIN site_days n ON n.site_id = d.site_id AND n.report_date = d.report_date + 1
WHERE d.site_id <> 0 AND d.cost > 0 AND d.report_date BETWEEN {_TRAINING_CUTOFF_SQL} AND {_TRAINING_CUTOFF_SQL} + 6
"""

HELD_OUT_REQUESTS = f"""
WITH {DETAIL},
days AS (
    SELECT site_id, {_TRAINING_CUTOFF_SQL} + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date
    FROM (SELECT site_id
          FROM site_requests
          WHERE site_id <> 0 AND report_date <= {_TRAINING_CUTOFF_SQL}
          GROUP BY site_id
          HAVING count(*) >= 14)
)
SELECT d.*, coalesce(a.total_requests, 0) AS actual_requests,
       coalesce(b.total_requests, 0) AS week_before_requests
FROM days d
LEFT JOIN site_requests a ON a.site_id = d.site_id AND a.report_date = d.report_date
LEFT JOIN site_requests b ON b.site_id = d.site_id AND b.report_date = d.report_date - 7
"""

REQUESTS_AND_REVENUE = f"""
WITH {DETAIL}, {REVENUE_ROWS}
SELECT site_id, report_date, total_requests, greatest(revenue, 0) AS revenue
FROM site_requests
JOIN daily_revenue USING (site_id, report_date)
WHERE site_id <> 0
"""
