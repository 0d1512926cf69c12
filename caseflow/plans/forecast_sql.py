"""Reference SQL for the forecast and streaming jobs whose output is fixed by the data."""

from caseflow.plans.feature_sql import SERIES_EXPORT_TYPED_SQL
from caseflow.plans.linelist_sql import CLEAN_CASES_SQL, DAILY_PANEL_SQL

_ROWS = """
WITH st AS (SELECT DISTINCT * FROM (""" + SERIES_EXPORT_TYPED_SQL + """) WHERE date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY date) - 1 AS t FROM st)"""

SUPERVISED_WINDOWS_SQL = _ROWS + """,
w AS (SELECT series_key, date AS anchor_date, t,
             [lag([v1, v2, v3, v4, v5, v6], 2) OVER s, lag([v1, v2, v3, v4, v5, v6], 1) OVER s,
              [v1, v2, v3, v4, v5, v6]] AS "window",
             lead(v1, 30) OVER s AS label,
             lead(t, 30) OVER s AS label_t
      FROM r WINDOW s AS (PARTITION BY series_key ORDER BY t))
SELECT series_key, anchor_date, "window", label FROM w WHERE t >= 2 AND label_t IS NOT NULL
"""

FUTURE_DATES_SQL = _ROWS + """,
last AS (SELECT series_key, max(date) AS d FROM r GROUP BY 1)
SELECT series_key, CAST(k AS INT) AS step, CAST(d + CAST(k AS INT) AS DATE) AS date
FROM last, range(1, 76) t(k)
"""

STREAMING_DAILY_PANEL_SQL = DAILY_PANEL_SQL

STREAMING_DEPARTMENT_STATUS_SQL = CLEAN_CASES_SQL + """
SELECT department, status, CAST(count(*) AS BIGINT) AS n FROM cases GROUP BY 1, 2
"""

#: Origins of the repeated forecasts with their known rows and the error of the origin's own count.
FORECAST_ORIGINS_SQL = """
WITH typed AS (
    SELECT DISTINCT series_key, TRY_CAST(date_text AS DATE) AS date, v1, v2, v3, v4, v5, v6, v7
    FROM series_export),
days AS (
    SELECT series_key, date, TRY_CAST(REPLACE(v1, ',', '') AS DOUBLE) AS v FROM typed),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY series_key ORDER BY date) AS k,
           COUNT(*) OVER (PARTITION BY series_key) AS n
    FROM days WHERE date IS NOT NULL AND v IS NOT NULL)
SELECT o.series_key, o.date AS origin, o.k AS n_train, AVG(ABS(o.v - later.v)) AS naive_mae
FROM numbered o JOIN numbered later
  ON later.series_key = o.series_key AND later.k BETWEEN o.k + 1 AND o.k + 30
WHERE o.date = LAST_DAY(o.date) AND o.date >= DATE '2020-08-31' AND o.k >= 63 AND o.k + 30 <= o.n
GROUP BY ALL
"""
