"""DuckDB reference queries for ``plans.steps``."""

from siteyield.plans.defaults import LAST_30_DAYS
from siteyield.plans.shared_sql import (
    DECODED_RESPONSES,
    REQUEST_VOLUME_ORDER,
    COST_ROWS,
    DAY,
    DETAIL,
    REVENUE_ROWS,
    SITE_DAYS,
    domain_label_sql,
)
from siteyield.plans.streams_sql import ALL_ALERTS
from siteyield.plans.volume_sql import REQUEST_DETAIL, REQUEST_EXTREMES, REQUEST_TOTALS

_SNAPSHOT_COLUMNS = "site_id, report_date, timezone('UTC', snapshot_ts) AS snapshot_ts"
_SEVERITY_ORDER = "round(d.revenue, 6), round(d.cost, 6) DESC, site_id"

REQUEST_ROWS = (
    "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM ad_requests"
)

REVENUE_ROWS_OF_DAY = f"""
WITH {REVENUE_ROWS}
SELECT {_SNAPSHOT_COLUMNS}, domain, ad_unit_id, amount FROM revenue_rows WHERE report_date = {DAY}
"""

COST_ROWS_OF_DAY = f"""
WITH {COST_ROWS} SELECT {_SNAPSHOT_COLUMNS}, campaign_id, amount FROM cost_rows WHERE report_date = {DAY}
"""

REQUEST_ROWS_OF_PERIOD = f"""
{REQUEST_ROWS} WHERE report_date BETWEEN DATE '{LAST_30_DAYS.start}' AND DATE '{LAST_30_DAYS.end}'
"""

POSITIVE_REQUESTS = f"""
{REQUEST_ROWS} WHERE ad_exchange_total_requests > 0 AND report_date IS NOT NULL
"""

REQUESTS_OF_BUYING_SITES = f"""
WITH {DETAIL}, {COST_ROWS} SELECT * FROM detail WHERE site_id IN (SELECT site_id FROM cost_rows)
"""

ATTRIBUTED_COST = (
    f"WITH {COST_ROWS} SELECT * FROM daily_cost WHERE cost > 0 AND site_id <> 0"
)

LATEST_COST_ROWS = f"WITH {COST_ROWS} SELECT {_SNAPSHOT_COLUMNS}, campaign_id, amount FROM last_cost_rows"

SITES_WITH_REVENUE = "SELECT DISTINCT site_id, report_date FROM ad_revenue"

COST_WITH_REVENUE = f"""
WITH {SITE_DAYS}
SELECT site_id, report_date, cost, revenue_second, revenue FROM site_days WHERE cost > 0
"""

DAYS_WITHIN_THRESHOLD = f"{COST_WITH_REVENUE} AND revenue <= 1"

LABELLED_SPENDING_DAYS = f"""
WITH {SITE_DAYS}
SELECT site_id, report_date, cost, revenue_second, revenue, {domain_label_sql(7)} AS domain
FROM site_days d
WHERE cost > 0
"""

ORDERED_ALERTS = f"{ALL_ALERTS} ORDER BY report_date, {_SEVERITY_ORDER}"

WORST_ALERTS = f"{ALL_ALERTS} ORDER BY {_SEVERITY_ORDER}, report_date LIMIT 15"

TOP_OF_RANKING = f"""
SELECT row_number() OVER (ORDER BY {REQUEST_VOLUME_ORDER}) AS place, *
FROM ({REQUEST_TOTALS})
QUALIFY place <= 10
"""

TOP_SITE_DETAIL = (
    f"{REQUEST_DETAIL} WHERE site_id IN (SELECT site_id FROM ({TOP_OF_RANKING}))"
)

SITE_EXTREMES = (
    f"WITH {DETAIL} SELECT site_id, {REQUEST_EXTREMES} FROM detail d GROUP BY site_id"
)

ORDERED_REQUESTS = f"{REQUEST_DETAIL} ORDER BY {REQUEST_VOLUME_ORDER}, report_date"

DECODED_ITEMS = f"""
WITH {DECODED_RESPONSES}
SELECT a.response_id, verdict, item_date, visitors
FROM visitor_responses
JOIN answers a USING (response_id)
LEFT JOIN items i ON i.response_id = a.response_id AND readable
"""
