"""Reference SQL for the regression jobs whose output is fixed by the data alone."""

from caseflow.plans.feature_sql import FEATURES_CTE
from caseflow.plans.linelist_sql import CLEAN_CASES_SQL

_DAYS = CLEAN_CASES_SQL + FEATURES_CTE + """,
days AS (SELECT date, new_cases AS label,
                CASE WHEN date <= DATE '2020-07-31' THEN 'train'
                     WHEN date BETWEEN DATE '2020-08-01' AND DATE '2021-02-28' THEN 'test'
                END AS split
         FROM features)"""

TIME_SPLIT_SQL = _DAYS + """
SELECT date, split, label FROM days WHERE split IS NOT NULL
"""

CONTIGUOUS_FOLDS_SQL = _DAYS + """
SELECT date, CAST(ntile(10) OVER (ORDER BY date) - 1 AS INT) AS fold FROM days WHERE split = 'train'
"""
