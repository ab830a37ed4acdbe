"""DuckDB SQL equivalents of the plans in ``plans.tables``."""

from siteyield.plans.shared_sql import FEED_ROWS, REVENUE_ROWS, ZONE
from siteyield.plans.tables import EXPECTED_TABLES, KEYWORDS
from siteyield.sources.schemas import COSTS, FEEDS, MEASURES, SCHEMAS

_UNION = "\nUNION ALL\n"

COLUMN_INVENTORY = f"""
SELECT table_name, ordinal_position::INT AS place, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      ELSE lower(data_type) END AS column_type,
       coalesce(column_comment, '') AS column_comment
FROM information_schema.columns
WHERE table_name IN {tuple(SCHEMAS)}
"""

_ROW_COUNTS_SQL = _UNION.join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in SCHEMAS
)

TABLE_ROW_COUNTS = f"""
SELECT table_name, table_name IN {EXPECTED_TABLES} AS of_interest, n IS NOT NULL AS found,
       n_columns, n AS n_rows
FROM ({_ROW_COUNTS_SQL})
JOIN (SELECT table_name, max(place) AS n_columns FROM ({COLUMN_INVENTORY}) GROUP BY ALL)
    USING (table_name)
FULL JOIN (SELECT unnest({list(EXPECTED_TABLES)}) AS table_name) USING (table_name)
"""

SEARCH_COLUMNS = f"""
SELECT keyword, table_name, count(*) AS n_matches,
       string_agg(column_name || ' (' || column_type || ')', ', ' ORDER BY place)
           AS matching_columns
FROM ({COLUMN_INVENTORY}), (SELECT unnest({list(KEYWORDS)}) AS keyword)
WHERE regexp_matches(column_name, keyword, 'i')
GROUP BY ALL
"""


def _build_column_profile_sql(table: str, column: str, data_type: str) -> str:
    value_expr = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    numeric_expr = "v" if data_type in ("bigint", "double") else "NULL"
    length_expr = "length(v)" if data_type == "string" else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
       min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
       max({length_expr})::INT AS max_length
FROM (SELECT {value_expr} AS v FROM {table})"""


COLUMN_PROFILE = _UNION.join(
    _build_column_profile_sql(table, field.name, field.dataType.simpleString())
    for table in FEEDS
    for field in SCHEMAS[table]
)

WAREHOUSE_INGEST = f"""
WITH {FEED_ROWS}
SELECT table_name, report_date,
       CASE WHEN site_id IS NULL THEN 'no_site'
            WHEN report_date IS NULL THEN 'no_day'
            WHEN measure IS NULL THEN 'no_measure'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, coalesce(sum(measure), 0) AS measure_sum
FROM feed_rows
GROUP BY ALL
"""

FEED_GAPS = f"""
WITH {FEED_ROWS},
present AS (
    SELECT DISTINCT table_name, site_id, report_date
    FROM feed_rows
    WHERE site_id IS NOT NULL AND report_date IS NOT NULL
),
gaps AS (
    SELECT table_name, site_id, report_date + 1 AS first_day,
           lead(report_date) OVER (PARTITION BY table_name, site_id ORDER BY report_date) - 1
               AS last_day
    FROM present
)
SELECT *, last_day - first_day + 1 AS n_days,
       (SELECT count(DISTINCT p.report_date)
        FROM present p
        WHERE p.site_id = g.site_id AND p.table_name <> g.table_name
          AND p.report_date BETWEEN g.first_day AND g.last_day) AS n_days_seen_elsewhere
FROM gaps g
WHERE first_day <= last_day
"""


def _build_duplicate_audit_sql(table: str) -> str:
    dedup_columns = ", ".join(
        name for name in SCHEMAS[table].names if name != "loaded_at"
    )
    date_expr = (
        f"timezone({ZONE}, snapshot_ts)::DATE" if table == COSTS else "report_date"
    )
    measure_expr = f"{MEASURES[table]}::DOUBLE"
    return f"""
SELECT '{table}' AS table_name, site_id, {date_expr} AS report_date, count(*) AS n_rows,
       count(*) FILTER (nth > 1) AS n_extra,
       coalesce(sum({measure_expr}) FILTER (nth > 1 AND isfinite({measure_expr})), 0) AS extra_amount
FROM (SELECT *, row_number() OVER (PARTITION BY {dedup_columns}) AS nth FROM {table})
GROUP BY ALL
HAVING n_extra > 0"""


REPEATED_ROW_AUDIT = _UNION.join(map(_build_duplicate_audit_sql, FEEDS))

INCOMPLETE_LAST_SNAPSHOTS = f"""
WITH {REVENUE_ROWS},
missing AS (
    SELECT *
    FROM revenue_rows
    ANTI JOIN last_revenue_rows USING (site_id, report_date, ad_unit_id)
    WHERE ad_unit_id IS NOT NULL
    QUALIFY sec = max(sec) OVER (PARTITION BY site_id, report_date, ad_unit_id)
)
SELECT site_id, report_date, count(DISTINCT ad_unit_id) AS n_missing_units,
       any_value(revenue) AS reported_revenue, sum(amount) / 1e6 AS missing_revenue
FROM missing
JOIN daily_revenue USING (site_id, report_date)
GROUP BY ALL
"""
