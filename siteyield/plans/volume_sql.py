"""DuckDB SQL equivalents of the plans in ``plans.volume``."""

from siteyield.plans.defaults import HISTORY, LAST_30_DAYS, SELECTION, TODAY
from siteyield.plans.shared_sql import REQUEST_VOLUME_ORDER, DAY, DETAIL

_LAST_30_DAYS_FILTER = (
    f"report_date BETWEEN DATE '{LAST_30_DAYS.start}' AND DATE '{LAST_30_DAYS.end}'"
)

_RANKING_CTES = f"""{DETAIL},
places AS (
    SELECT report_date,
           row_number() OVER (PARTITION BY report_date ORDER BY {REQUEST_VOLUME_ORDER})::INT AS place,
           site_id, domain, total_requests
    FROM detail
)"""

REQUEST_DETAIL = f"WITH {DETAIL} SELECT * FROM detail"

ALL_SITES_REPORT = f"{REQUEST_DETAIL} WHERE report_date = {DAY}"

TOP_SITES_REPORT = f"""
WITH {_RANKING_CTES}
SELECT *
FROM detail
SEMI JOIN (SELECT * FROM places WHERE place <= 10) USING (site_id, report_date)
WHERE report_date = {DAY}
"""

SELECTED_SITES_REPORT = f"""
WITH {_RANKING_CTES}
SELECT *
FROM detail
SEMI JOIN (SELECT * FROM places WHERE place IN ({SELECTION})) USING (site_id, report_date)
WHERE report_date = {DAY}
"""

REQUEST_REPORT_ARCHIVE = f"""
WITH {DETAIL}
SELECT strftime(report_date, '%Y%m%d') AS day_key, *
FROM detail
WHERE report_date >= DATE '{TODAY}' - 30
"""

_SITE_DOMAIN_TOTALS = """
SELECT site_id, domain, sum(total_requests)::BIGINT AS total_requests,
       count(DISTINCT report_date) AS days_with_data
FROM detail"""

REQUEST_TOTALS = f"WITH {DETAIL} {_SITE_DOMAIN_TOTALS} GROUP BY ALL"

RANKED_SITES = f"""
WITH {DETAIL}
SELECT row_number() OVER (ORDER BY {REQUEST_VOLUME_ORDER}) AS place, *
FROM ({_SITE_DOMAIN_TOTALS} WHERE {_LAST_30_DAYS_FILTER} GROUP BY ALL)
"""

_MAIN_DOMAIN = (
    "first(d.domain ORDER BY d.total_requests DESC, d.domain DESC NULLS LAST)"
)

SITE_TOTALS = f"""
WITH {DETAIL}
SELECT site_id, {_MAIN_DOMAIN} AS domain, sum(d.total_requests)::BIGINT AS total_requests,
       count(DISTINCT d.domain) AS n_domains
FROM detail d
WHERE site_id IS NOT NULL AND {_LAST_30_DAYS_FILTER}
GROUP BY site_id
"""

TOP_SITES = f"""
WITH {DETAIL},
sites AS (
    SELECT report_date, site_id, {_MAIN_DOMAIN} AS domain,
           sum(d.total_requests)::BIGINT AS total_requests
    FROM detail d
    WHERE site_id IS NOT NULL
    GROUP BY report_date, site_id
)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY {REQUEST_VOLUME_ORDER})::INT AS place,
       site_id, domain, total_requests
FROM sites
QUALIFY place <= 10
"""

TOP_SITE_DOMAINS = f"WITH {_RANKING_CTES} SELECT * FROM places WHERE place <= 10"

REQUEST_EXTREMES = """
       first(domain ORDER BY d.total_requests DESC, domain NULLS LAST) AS max_domain,
       max(d.total_requests) AS max_requests,
       first(domain ORDER BY d.total_requests, domain NULLS LAST) AS min_domain,
       min(d.total_requests) AS min_requests"""

REQUEST_SUMMARY = f"""
WITH {DETAIL}
SELECT report_date, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       count(DISTINCT domain) AS n_domains, sum(d.total_requests)::BIGINT AS total_requests,
       avg(d.total_requests) AS mean_per_row, {REQUEST_EXTREMES}
FROM detail d
GROUP BY report_date
"""

REQUEST_BANDS = f"""
WITH {DETAIL},
bands(band_no, band, low, high) AS (
    VALUES (1, '0 - 1K', 0, 1e3), (2, '1K - 10K', 1e3, 1e4), (3, '10K - 100K', 1e4, 1e5),
           (4, '100K - 1M', 1e5, 1e6), (5, '1M+', 1e6, 1e19)
)
SELECT report_date, band_no, band,
       count(*) FILTER (total_requests >= low AND total_requests < high) AS n_pairs
FROM detail, bands
GROUP BY ALL
"""

REQUEST_CONCENTRATION = f"""
WITH {DETAIL},
ranked AS (
    SELECT report_date, total_requests AS n, row_number() OVER w AS place,
           sum(total_requests) OVER w AS so_far,
           sum(total_requests) OVER (PARTITION BY report_date) AS whole
    FROM site_requests
    WINDOW w AS (PARTITION BY report_date ORDER BY total_requests DESC, site_id)
),
pairs AS (
    SELECT report_date, sum(abs(a.total_requests - b.total_requests)) AS differences
    FROM site_requests a
    JOIN site_requests b USING (report_date)
    GROUP BY ALL
)
SELECT report_date, count(*) AS n_sites, sum(n)::BIGINT AS total_requests,
       sum(n) FILTER (place <= 10) / sum(n) AS top_ten_share,
       min(place) FILTER (so_far * 5 >= whole * 4) AS sites_for_80,
       any_value(differences) / (2 * count(*) * sum(n)) AS gini
FROM ranked
JOIN pairs USING (report_date)
GROUP BY report_date
"""

REQUEST_TRENDS = f"""
WITH {DETAIL},
calendar AS (
    SELECT site_id,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS d
    FROM site_requests
    GROUP BY site_id
),
series AS (
    SELECT c.site_id, d, coalesce(total_requests, 0) AS n
    FROM calendar c
    LEFT JOIN site_requests s ON s.site_id = c.site_id AND s.report_date = d
)
SELECT a.site_id, a.d AS report_date, a.n AS total_requests,
       avg(b.n) FILTER (b.d > a.d - 7) AS mean_7d,
       a.n / nullif(max(b.n) FILTER (b.d = a.d - 7), 0) AS week_ratio
FROM series a
JOIN series b ON b.site_id = a.site_id AND b.d BETWEEN a.d - 7 AND a.d
GROUP BY a.site_id, a.d, a.n
"""

REQUEST_DROP_ALERTS = f"""
WITH {DETAIL},
calendar AS (
    SELECT site_id,
           unnest(generate_series(DATE '{HISTORY.start}', DATE '{HISTORY.end}',
                                  INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT site_id FROM site_requests WHERE site_id <> 0)
),
series AS (
    SELECT site_id, report_date, coalesce(s.total_requests, 0) AS total_requests,
           quantile_disc(coalesce(s.total_requests, 0), 0.5) OVER (
               PARTITION BY site_id ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS usual_requests
    FROM calendar
    LEFT JOIN site_requests s USING (site_id, report_date)
)
SELECT *, total_requests / usual_requests AS share_left
FROM series
WHERE report_date >= DATE '{HISTORY.start}' + 7
  AND usual_requests >= 1000 AND total_requests * 2 < usual_requests
"""

SITE_DOMAIN_HISTORY = f"""
WITH {DETAIL},
main AS (
    SELECT site_id, report_date, {_MAIN_DOMAIN} AS domain
    FROM detail d
    WHERE site_id IS NOT NULL AND d.domain <> ''
    GROUP BY site_id, report_date
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY report_date)
              - row_number() OVER (PARTITION BY site_id, domain ORDER BY report_date) AS run
    FROM main
)
SELECT site_id, domain, min(report_date) AS valid_from,
       lead(min(report_date)) OVER (PARTITION BY site_id ORDER BY min(report_date)) AS valid_to,
       count(*) AS days_with_data
FROM runs
GROUP BY site_id, domain, run
"""

SITE_DOMAIN_GROUPS = """
WITH RECURSIVE
links AS (SELECT DISTINCT site_id, domain FROM ad_requests WHERE site_id <> 0 AND domain <> ''),
neighbours AS (
    SELECT DISTINCT a.site_id AS one, b.site_id AS other FROM links a JOIN links b USING (domain)
),
reached(site_id, other) AS (
    SELECT site_id, site_id FROM links
    UNION
    SELECT r.site_id, n.other FROM reached r JOIN neighbours n ON n.one = r.other
),
members AS (SELECT site_id, min(other) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT site_id) AS n_sites, count(DISTINCT domain) AS n_domains
    FROM members
    JOIN links USING (site_id)
    GROUP BY ALL
)
SELECT site_id, group_id, n_sites, n_domains FROM members JOIN sizes USING (group_id)
"""

HEAVY_DOMAINS = f"""
WITH {DETAIL}
SELECT domain, sum(total_requests)::BIGINT AS approx_requests,
       (sum(sum(total_requests)) OVER ())::BIGINT AS all_requests
FROM domain_requests
GROUP BY domain
QUALIFY approx_requests::HUGEINT * 1000 >= all_requests
"""
