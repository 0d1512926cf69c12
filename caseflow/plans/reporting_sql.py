"""Reference SQL for case outcomes and lagged correlations, for DuckDB over the raw tables."""

from caseflow.plans.feature_sql import MOBILITY_TYPED_SQL
from caseflow.plans.linelist_sql import CLEAN_CASES_SQL, REGIONAL_CALENDAR_PANEL_SQL
from caseflow.sources.schemas import MOBILITY_MEASURES

CASE_OUTCOME_CURVES_SQL = CLEAN_CASES_SQL + """,
e AS (SELECT CASE WHEN age >= 100 THEN 'age_100_plus' WHEN age >= 80 THEN 'age_80_99'
                  WHEN age >= 60 THEN 'age_60_79' WHEN age >= 40 THEN 'age_40_59'
                  WHEN age >= 20 THEN 'age_20_39' WHEN age >= 0 THEN 'age_0_19' END AS age_band,
             greatest(0, coalesce(died_on, recovered_on, DATE '2021-03-15') - diagnosed_on) AS duration,
             is_deceased AS died, is_recovered AS recovered
      FROM cases WHERE diagnosed_on IS NOT NULL),
g AS (SELECT age_band, CAST(unnest(range(max(duration) + 1)) AS INT) AS day FROM e GROUP BY age_band),
r AS (SELECT g.age_band, g.day, count(*) AS at_risk,
             sum(CASE WHEN duration = day THEN died ELSE 0 END) AS d,
             sum(CASE WHEN duration = day THEN recovered ELSE 0 END) AS h
      FROM g JOIN e ON g.age_band IS NOT DISTINCT FROM e.age_band AND e.duration >= g.day GROUP BY 1, 2),
o AS (SELECT *, product(1 - (d + h) / at_risk) OVER (PARTITION BY age_band ORDER BY day) AS open_share
      FROM r),
p AS (SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY age_band ORDER BY day) AS before FROM o)
SELECT age_band, day, at_risk,
       sum(before * d / at_risk) OVER (PARTITION BY age_band ORDER BY day) AS died_share,
       sum(before * h / at_risk) OVER (PARTITION BY age_band ORDER BY day) AS recovered_share,
       open_share
FROM p
"""

MOBILITY_LAG_CORRELATION_SQL = "WITH panel AS (" + REGIONAL_CALENDAR_PANEL_SQL + """),
typed AS (""" + MOBILITY_TYPED_SQL + """),
long AS (""" + " UNION ALL ".join(
    f"SELECT region, date, '{m}' AS measure, max({m}) AS value FROM typed GROUP BY 1, 2"
    for m in MOBILITY_MEASURES) + """)
SELECT p.department, l.measure, CAST(p.date - l.date AS INT) AS lag, count(*) AS n_days,
       CASE WHEN min(value) < max(value) AND min(cases) < max(cases) THEN corr(value, cases) END AS corr
FROM long l JOIN panel p ON l.region = p.department AND p.date - l.date BETWEEN 0 AND 30
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
"""
