"""Reference SQL for the feature-table jobs, run in DuckDB over the raw
tables registered as views under their own names."""

from caseflow.plans.linelist_sql import CLEAN_CASES_SQL

INDICATORS_TYPED_SQL = """
SELECT CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS date, population,
       CASE WHEN isnan(stringency_index) THEN NULL ELSE stringency_index END AS stringency_index,
       total_tests, new_tests, new_deaths, total_deaths, new_cases, total_cases
FROM (SELECT DISTINCT * FROM indicators WHERE location_code = 'HOM')
"""

_MOBILITY_MEASURES = ("retail_and_recreation", "grocery_and_pharmacy", "parks",
                      "transit_stations", "workplaces", "residential")
_M = [f"{m}_percent_change_from_baseline" for m in _MOBILITY_MEASURES]

MOBILITY_TYPED_SQL = """
SELECT CASE WHEN upper(trim(sub_region)) IN ('', 'NULL') THEN NULL
            ELSE upper(trim(sub_region)) END AS region,
       CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS date,
       """ + ",\n       ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _M) + """
FROM mobility
"""

SERIES_EXPORT_TYPED_SQL = """
SELECT series_key, CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) AS date,
       """ + ",\n       ".join(f"TRY_CAST(replace(v{i}, ',', '') AS DOUBLE) AS v{i}"
                               for i in range(1, 8)) + """
FROM series_export
"""

_BANDS = """CASE WHEN age >= 100 THEN 'age_100_plus' WHEN age >= 80 THEN 'age_80_99'
                  WHEN age >= 60 THEN 'age_60_79' WHEN age >= 40 THEN 'age_40_59'
                  WHEN age >= 20 THEN 'age_20_39' WHEN age >= 0 THEN 'age_0_19' END"""

# The feature table as a chain of CTEs ending in ``features``; appended to the cleaning CTEs.
FEATURES_CTE = """,
ind AS (""" + INDICATORS_TYPED_SQL + """),
mob AS (""" + MOBILITY_TYPED_SQL + """),
spine AS (SELECT date, max(population) AS population, max(stringency_index) AS stringency_index,
                 max(total_tests) AS total_tests, max(new_tests) AS new_tests,
                 max(new_deaths) AS new_deaths, max(total_deaths) AS total_deaths,
                 max(new_cases) AS new_cases, max(total_cases) AS total_cases
          FROM ind WHERE date BETWEEN DATE '2020-03-07' AND DATE '2021-02-28' GROUP BY date),
rec AS (SELECT recovered_on AS date, count(*) AS n FROM cases WHERE recovered_on IS NOT NULL GROUP BY 1),
dead AS (SELECT died_on AS date, count(*) AS n FROM cases WHERE died_on IS NOT NULL GROUP BY 1),
diag AS (SELECT diagnosed_on AS date,
                count(CASE WHEN sex = 'F' THEN 1 END) AS sex_f,
                count(CASE WHEN sex = 'M' THEN 1 END) AS sex_m,
                count(CASE WHEN """ + _BANDS + """ = 'age_0_19' THEN 1 END) AS age_0_19,
                count(CASE WHEN """ + _BANDS + """ = 'age_20_39' THEN 1 END) AS age_20_39,
                count(CASE WHEN """ + _BANDS + """ = 'age_40_59' THEN 1 END) AS age_40_59,
                count(CASE WHEN """ + _BANDS + """ = 'age_60_79' THEN 1 END) AS age_60_79,
                count(CASE WHEN """ + _BANDS + """ = 'age_80_99' THEN 1 END) AS age_80_99,
                count(CASE WHEN """ + _BANDS + """ = 'age_100_plus' THEN 1 END) AS age_100_plus
         FROM cases WHERE diagnosed_on IS NOT NULL GROUP BY 1),
filled AS (
  SELECT s.date,
         CAST(coalesce(s.stringency_index, 0) AS DOUBLE) AS stringency_index,
         CAST(coalesce(s.total_tests, 0) AS BIGINT) AS total_tests,
         CAST(coalesce(s.new_tests, 0) AS BIGINT) AS new_tests,
         CAST(coalesce(s.new_deaths, 0) AS BIGINT) AS new_deaths,
         CAST(coalesce(s.total_deaths, 0) AS BIGINT) AS total_deaths,
         CAST(coalesce(s.new_cases, 0) AS BIGINT) AS new_cases,
         CAST(coalesce(s.total_cases, 0) AS BIGINT) AS total_cases,
         CAST(coalesce(rec.n, 0) AS BIGINT) AS recoveries,
         CAST(coalesce(dead.n, 0) AS BIGINT) AS deaths,
         CAST(coalesce(diag.sex_f, 0) AS BIGINT) AS sex_f,
         CAST(coalesce(diag.sex_m, 0) AS BIGINT) AS sex_m,
         CAST(coalesce(diag.age_0_19, 0) AS BIGINT) AS age_0_19,
         CAST(coalesce(diag.age_20_39, 0) AS BIGINT) AS age_20_39,
         CAST(coalesce(diag.age_40_59, 0) AS BIGINT) AS age_40_59,
         CAST(coalesce(diag.age_60_79, 0) AS BIGINT) AS age_60_79,
         CAST(coalesce(diag.age_80_99, 0) AS BIGINT) AS age_80_99,
         CAST(coalesce(diag.age_100_plus, 0) AS BIGINT) AS age_100_plus,
         CAST(coalesce(s.population - s.total_cases, s.population, 0) AS BIGINT) AS susceptible
  FROM spine s LEFT JOIN rec ON s.date = rec.date LEFT JOIN dead ON s.date = dead.date
  LEFT JOIN diag ON s.date = diag.date
),
features AS (
  SELECT f.*, """ + ", ".join(f"m.{m}" for m in _M) + """
  FROM filled f LEFT JOIN (SELECT date, """ + ", ".join(f"max({m}) AS {m}" for m in _M) + """
                           FROM mob WHERE region IS NULL GROUP BY date) m ON f.date = m.date
)"""

FEATURE_COLUMNS = ("stringency_index", "total_tests", "new_tests", "new_deaths", "total_deaths",
                   "new_cases", "total_cases", "recoveries", "deaths", "sex_f", "sex_m",
                   "age_0_19", "age_20_39", "age_40_59", "age_60_79", "age_80_99",
                   "age_100_plus", "susceptible", *_M)

DAILY_FEATURE_TABLE_SQL = CLEAN_CASES_SQL + FEATURES_CTE + """
SELECT * FROM features
"""

# Forward fill of the mobility measures: the last non-null value up to each day.
FILLED_CTE = FEATURES_CTE + """,
ffill AS (
  SELECT date, """ + ", ".join(
    c if c not in _M else
    f"last_value({c} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING "
    f"AND CURRENT ROW) AS {c}" for c in FEATURE_COLUMNS) + """
  FROM features
)"""

FORWARD_FILLED_FEATURES_SQL = CLEAN_CASES_SQL + FILLED_CTE + """
SELECT date, """ + ", ".join(_M) + """ FROM ffill
"""

_ALL_COLUMNS = ("date",) + FEATURE_COLUMNS

NULL_PROFILE_SQL = CLEAN_CASES_SQL + FILLED_CTE + """
SELECT b.column_name, b.has_missing, a.after_fill FROM
(UNPIVOT (SELECT """ + ", ".join(
    f"bool_or({c} IS NULL{' OR isnan(' + c + ')' if c in _M or c == 'stringency_index' else ''})"
    f" AS {c}" for c in _ALL_COLUMNS) + """ FROM features)
 ON COLUMNS(*) INTO NAME column_name VALUE has_missing) b
JOIN
(UNPIVOT (SELECT """ + ", ".join(
    f"bool_or({c} IS NULL{' OR isnan(' + c + ')' if c in _M or c == 'stringency_index' else ''})"
    f" AS {c}" for c in _ALL_COLUMNS) + """ FROM ffill)
 ON COLUMNS(*) INTO NAME column_name VALUE after_fill) a
ON a.column_name = b.column_name
"""

FEATURE_LONG_FORM_SQL = CLEAN_CASES_SQL + FEATURES_CTE + """,
long AS (SELECT date, variable, value FROM (
  SELECT date, unnest([""" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS) + """]) AS variable,
         unnest([""" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + """]) AS value
  FROM features))
SELECT date, variable, value FROM long
"""

FEATURE_SUMMARY_SQL = CLEAN_CASES_SQL + FEATURES_CTE + """,
long AS (SELECT date, variable, value FROM (
  SELECT date, unnest([""" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS) + """]) AS variable,
         unnest([""" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + """]) AS value
  FROM features))
SELECT variable AS column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY 1
"""

TABLE_EXTENT_SQL = CLEAN_CASES_SQL + FEATURES_CTE + """,
st AS (""" + SERIES_EXPORT_TYPED_SQL + """)
SELECT 'features' AS name, CAST(count(*) AS BIGINT) AS n_rows, 25 AS n_columns,
       min(date) AS first_date, max(date) AS last_date FROM features
UNION ALL
SELECT series_key, CAST(count(*) AS BIGINT), 9, min(date), max(date) FROM st GROUP BY 1
"""

_PAIRS = [(FEATURE_COLUMNS[i], FEATURE_COLUMNS[j])
          for i in range(len(FEATURE_COLUMNS)) for j in range(i)]

FEATURE_CORRELATIONS_SQL = CLEAN_CASES_SQL + FILLED_CTE + """,
pairs AS (SELECT """ + ",\n  ".join(
    f"CASE WHEN stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0 "
    f"OR stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0 THEN NULL "
    f"ELSE covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) * "
    f"stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END)) END AS p{k}"
    for k, (a, b) in enumerate(_PAIRS)) + """ FROM ffill)
SELECT row_var, col_var, corr FROM (
  SELECT unnest([""" + ", ".join(f"'{a}'" for a, _ in _PAIRS) + """]) AS row_var,
         unnest([""" + ", ".join(f"'{b}'" for _, b in _PAIRS) + """]) AS col_var,
         unnest([""" + ", ".join(f"p{k}" for k in range(len(_PAIRS))) + """]) AS corr
  FROM pairs)
"""

_MODEL_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in ("new_cases", "total_cases"))

ROBUST_SCALED_FEATURES_SQL = CLEAN_CASES_SQL + FILLED_CTE + """,
mf AS (SELECT date, """ + ", ".join(
    f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in _MODEL_FEATURES) + """ FROM ffill),
long AS (SELECT date, feature, x FROM (
  SELECT date, unnest([""" + ", ".join(f"'{c}'" for c in _MODEL_FEATURES) + """]) AS feature,
         unnest([""" + ", ".join(_MODEL_FEATURES) + """]) AS x FROM mf)),
st AS (SELECT feature, quantile_cont(x, 0.5) AS med,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM long GROUP BY 1)
SELECT long.date, long.feature,
       (long.x - st.med) / CASE WHEN st.iqr = 0 THEN 1 ELSE st.iqr END AS scaled
FROM long JOIN st ON long.feature = st.feature
"""

STANDARD_SCALED_SERIES_SQL = """
WITH st AS (""" + SERIES_EXPORT_TYPED_SQL + """),
long AS (SELECT series_key, date, column_name, x FROM (
  SELECT series_key, date, unnest(['v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7']) AS column_name,
         unnest([v1, v2, v3, v4, v5, v6, v7]) AS x FROM st)),
stats AS (SELECT series_key, column_name, avg(x) AS centre,
                 CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
          FROM long GROUP BY 1, 2)
SELECT l.series_key, l.date, l.column_name, (l.x - s.centre) / s.scale AS value, s.centre, s.scale
FROM long l JOIN stats s ON l.series_key IS NOT DISTINCT FROM s.series_key
                        AND l.column_name = s.column_name
"""
