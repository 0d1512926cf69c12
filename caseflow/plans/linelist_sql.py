"""Reference SQL for the line-list jobs, written independently of the
DataFrame code: three separate aggregates joined back together where the
jobs use one exploded aggregate. It runs in DuckDB over the raw tables
registered as views under their own names, and the tests compare each job
with it.
"""

CLEAN_CASES_SQL = """
WITH raw AS (SELECT DISTINCT * FROM case_reports),
t AS (
  SELECT case_id, diagnosed_on, died_on, recovered_on, age,
         upper(trim(sex)) AS sex, upper(trim(department)) AS department,
         upper(trim(municipality)) AS municipality, upper(trim(care_location)) AS care_location,
         upper(trim(recovery_type)) AS recovery_type,
         upper(trim(contagion_source)) AS contagion_source, upper(trim(condition)) AS condition
  FROM raw
),
n AS (
  SELECT case_id, diagnosed_on, died_on, recovered_on, age,
         CASE WHEN sex IN ('', 'NULL') THEN NULL ELSE sex END AS sex,
         CASE WHEN department IN ('', 'NULL') THEN NULL
              WHEN department = 'PUERTO CORAL D.T.' THEN 'COSTA NORTE'
              WHEN department = 'BAHÍA LUNA D.T.' THEN 'ISLAS DEL SOL'
              WHEN department = 'CERRO AZUL D.E.' THEN 'ALTAMIRA'
              WHEN department = 'LAGUNA VERDE D.T.' THEN 'ESMERALDA'
              ELSE department END AS department,
         CASE WHEN municipality IN ('', 'NULL') THEN NULL ELSE municipality END AS municipality,
         CASE WHEN care_location IN ('', 'NULL') THEN NULL ELSE care_location END AS care_location,
         CASE WHEN recovery_type IN ('', 'NULL') THEN NULL ELSE recovery_type END AS recovery_type,
         CASE WHEN contagion_source IN ('', 'NULL') THEN NULL ELSE contagion_source END
           AS contagion_source,
         CASE WHEN condition IN ('', 'NULL') THEN NULL ELSE condition END AS condition
  FROM t
),
cases AS (
  SELECT *,
         CASE WHEN died_on IS NOT NULL THEN 'FALLECIDO'
              WHEN recovered_on IS NOT NULL THEN 'RECUPERADO' ELSE 'ACTIVO' END AS status,
         CAST(died_on IS NOT NULL AS INT) AS is_deceased,
         CAST(died_on IS NULL AND recovered_on IS NOT NULL AS INT) AS is_recovered,
         CAST(died_on IS NULL AND recovered_on IS NULL AS INT) AS is_active,
         1 AS one
  FROM n
)"""

LINE_LIST_INGEST_SQL = CLEAN_CASES_SQL + """
SELECT * FROM cases
"""

# Daily counts of each kind on its own date column, as three aggregates.
_DAILY_KINDS = """,
c AS (SELECT diagnosed_on AS date, CAST(count(*) AS BIGINT) AS n FROM cases
      WHERE diagnosed_on IS NOT NULL AND diagnosed_on <= DATE '2021-02-28' GROUP BY 1),
r AS (SELECT recovered_on AS date, CAST(sum(is_recovered) AS BIGINT) AS n FROM cases
      WHERE recovered_on IS NOT NULL AND recovered_on <= DATE '2021-02-28' GROUP BY 1),
d AS (SELECT died_on AS date, CAST(sum(is_deceased) AS BIGINT) AS n FROM cases
      WHERE died_on IS NOT NULL AND died_on <= DATE '2021-02-28' GROUP BY 1)"""

DAILY_PANEL_SQL = CLEAN_CASES_SQL + _DAILY_KINDS + """,
p AS (SELECT c.date, c.n AS cases, r.n AS recoveries, d.n AS deaths
      FROM c LEFT JOIN r ON c.date = r.date LEFT JOIN d ON c.date = d.date)
SELECT date, cases, recoveries, deaths,
       CAST(sum(cases - coalesce(recoveries, 0) - coalesce(deaths, 0))
            OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS active
FROM p
"""

DAILY_FLOW_SQL = CLEAN_CASES_SQL + _DAILY_KINDS + """
SELECT 'CASES' AS kind, date, n FROM c
UNION ALL SELECT 'RECOVERIES', date, n FROM r
UNION ALL SELECT 'DEATHS', date, n FROM d
"""

_DEPARTMENT_KINDS = """,
c AS (SELECT department, diagnosed_on AS date, CAST(count(*) AS BIGINT) AS n FROM cases
      WHERE diagnosed_on IS NOT NULL AND diagnosed_on <= DATE '2021-02-28' GROUP BY 1, 2),
r AS (SELECT department, recovered_on AS date, CAST(sum(is_recovered) AS BIGINT) AS n FROM cases
      WHERE recovered_on IS NOT NULL AND recovered_on <= DATE '2021-02-28' GROUP BY 1, 2),
d AS (SELECT department, died_on AS date, CAST(sum(is_deceased) AS BIGINT) AS n FROM cases
      WHERE died_on IS NOT NULL AND died_on <= DATE '2021-02-28' GROUP BY 1, 2)"""

DAILY_FLOW_BY_DEPARTMENT_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """
SELECT department, 'CASES' AS kind, date, n FROM c
UNION ALL SELECT department, 'RECOVERIES', date, n FROM r
UNION ALL SELECT department, 'DEATHS', date, n FROM d
"""

REGIONAL_PANEL_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """
SELECT c.department, c.date, c.n AS cases, r.n AS recoveries, d.n AS deaths
FROM c
LEFT JOIN r ON c.department IS NOT DISTINCT FROM r.department AND c.date = r.date
LEFT JOIN d ON c.department IS NOT DISTINCT FROM d.department AND c.date = d.date
"""

ACTIVE_SERIES_BY_DEPARTMENT_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """,
p AS (SELECT c.department, c.date,
             c.n - coalesce(r.n, 0) - coalesce(d.n, 0) AS net
      FROM c
      LEFT JOIN r ON c.department IS NOT DISTINCT FROM r.department AND c.date = r.date
      LEFT JOIN d ON c.department IS NOT DISTINCT FROM d.department AND c.date = d.date)
SELECT department, date,
       CAST(sum(net) OVER (PARTITION BY department ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS active
FROM p
"""

ACTIVE_SERIES_SQL = CLEAN_CASES_SQL + _DAILY_KINDS + """,
first AS (SELECT min(diagnosed_on) AS d0 FROM cases),
cal AS (SELECT CAST(unnest(generate_series(d0, DATE '2021-02-28', INTERVAL 1 DAY)) AS DATE)
          AS date FROM first),
inflow AS (SELECT c.date, c.n - coalesce(r.n, 0) - coalesce(d.n, 0) AS net
           FROM c LEFT JOIN r ON c.date = r.date LEFT JOIN d ON c.date = d.date),
calendar AS (SELECT cal.date, coalesce(c.n, 0) - coalesce(r.n, 0) - coalesce(d.n, 0) AS net
             FROM cal LEFT JOIN c ON cal.date = c.date LEFT JOIN r ON cal.date = r.date
             LEFT JOIN d ON cal.date = d.date)
SELECT 'inflow' AS spine, date,
       CAST(sum(net) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS active
FROM inflow
UNION ALL
SELECT 'calendar', date,
       CAST(sum(net) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT)
FROM calendar
"""

CUMULATIVE_PANEL_SQL = CLEAN_CASES_SQL + _DAILY_KINDS + """,
cy AS (SELECT date, CAST(sum(n) OVER (PARTITION BY year(date) ORDER BY date) AS BIGINT) AS t FROM c),
ry AS (SELECT date, CAST(sum(n) OVER (PARTITION BY year(date) ORDER BY date) AS BIGINT) AS t FROM r),
dy AS (SELECT date, CAST(sum(n) OVER (PARTITION BY year(date) ORDER BY date) AS BIGINT) AS t FROM d),
act AS (SELECT c.date,
               CAST(sum(c.n - coalesce(r.n, 0) - coalesce(d.n, 0))
                    OVER (ORDER BY c.date) AS BIGINT) AS active
        FROM c LEFT JOIN r ON c.date = r.date LEFT JOIN d ON c.date = d.date)
SELECT CAST(year(cy.date) AS INT) AS year, cy.date, cy.t AS cases_ytd, ry.t AS recoveries_ytd,
       dy.t AS deaths_ytd, act.active
FROM cy LEFT JOIN ry ON cy.date = ry.date LEFT JOIN dy ON cy.date = dy.date
JOIN act ON cy.date = act.date
"""

CUMULATIVE_PANEL_BY_DEPARTMENT_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """,
cy AS (SELECT department, date, CAST(sum(n) OVER (PARTITION BY department, year(date)
                                                  ORDER BY date) AS BIGINT) AS t FROM c),
ry AS (SELECT department, date, CAST(sum(n) OVER (PARTITION BY department, year(date)
                                                  ORDER BY date) AS BIGINT) AS t FROM r),
dy AS (SELECT department, date, CAST(sum(n) OVER (PARTITION BY department, year(date)
                                                  ORDER BY date) AS BIGINT) AS t FROM d),
act AS (SELECT c.department, c.date,
               CAST(sum(c.n - coalesce(r.n, 0) - coalesce(d.n, 0))
                    OVER (PARTITION BY c.department ORDER BY c.date) AS BIGINT) AS active
        FROM c
        LEFT JOIN r ON c.department IS NOT DISTINCT FROM r.department AND c.date = r.date
        LEFT JOIN d ON c.department IS NOT DISTINCT FROM d.department AND c.date = d.date)
SELECT cy.department, CAST(year(cy.date) AS INT) AS year, cy.date, cy.t AS cases_ytd,
       ry.t AS recoveries_ytd, dy.t AS deaths_ytd, act.active
FROM cy
LEFT JOIN ry ON cy.department IS NOT DISTINCT FROM ry.department AND cy.date = ry.date
LEFT JOIN dy ON cy.department IS NOT DISTINCT FROM dy.department AND cy.date = dy.date
JOIN act ON cy.department IS NOT DISTINCT FROM act.department AND cy.date = act.date
"""

REGIONAL_CALENDAR_PANEL_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """,
depts AS (SELECT DISTINCT department FROM cases),
cal AS (SELECT CAST(unnest(generate_series(DATE '2020-03-02', DATE '2021-02-28', INTERVAL 1 DAY))
                    AS DATE) AS date),
grid AS (SELECT department, date FROM depts, cal)
SELECT g.department, g.date, coalesce(c.n, 0) AS cases, coalesce(r.n, 0) AS recoveries,
       coalesce(d.n, 0) AS deaths
FROM grid g
LEFT JOIN c ON g.department IS NOT DISTINCT FROM c.department AND g.date = c.date
LEFT JOIN r ON g.department IS NOT DISTINCT FROM r.department AND g.date = r.date
LEFT JOIN d ON g.department IS NOT DISTINCT FROM d.department AND g.date = d.date
"""

TIER_PANEL_SQL = CLEAN_CASES_SQL + _DEPARTMENT_KINDS + """
SELECT CASE WHEN c.department IN ('VILLA SOLANA D.C.', 'ALTAMIRA', 'CAÑAVERAL', 'VALLE DEL RÍO')
            THEN 1
            WHEN c.department IN ('ESMERALDA', 'COSTA NORTE', 'SIERRA CLARA', 'LLANO ORIENTAL',
                                  'BRISAS', 'MONTE ALEGRE', 'PALMARES', 'TIERRA FRÍA',
                                  'SAN JOAQUÍN', 'LAS GARZAS') THEN 2
            ELSE 3 END AS tier,
       c.department, c.date, c.n AS cases, r.n AS recoveries, d.n AS deaths
FROM c
LEFT JOIN r ON c.department = r.department AND c.date = r.date
LEFT JOIN d ON c.department = d.department AND c.date = d.date
WHERE c.department IS NOT NULL
"""

MONTHLY_RATES_SQL = CLEAN_CASES_SQL + _DAILY_KINDS + """,
p AS (SELECT c.date, c.n AS cases, r.n AS recoveries, d.n AS deaths
      FROM c LEFT JOIN r ON c.date = r.date LEFT JOIN d ON c.date = d.date),
m AS (SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
             CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
             CAST(coalesce(sum(recoveries), 0) AS BIGINT) AS recoveries,
             CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
      FROM p GROUP BY 1, 2)
SELECT year, month, cases, recoveries, deaths,
       CASE WHEN cases = 0 THEN NULL ELSE round_even(deaths / cases, 4) END AS mortality,
       CASE WHEN cases = 0 THEN NULL ELSE round_even(recoveries / cases, 4) END AS recovery
FROM m
"""

DEPARTMENT_MONTHLY_RATES_SQL = "WITH rp AS (" + REGIONAL_PANEL_SQL + """),
m AS (SELECT department, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
             CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
             CAST(coalesce(sum(recoveries), 0) AS BIGINT) AS recoveries,
             CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
      FROM rp GROUP BY 1, 2, 3)
SELECT department, year, month, cases, recoveries, deaths,
       CASE WHEN cases = 0 THEN NULL ELSE round_even(deaths / cases, 4) END AS mortality,
       CASE WHEN cases = 0 THEN NULL ELSE round_even(recoveries / cases, 4) END AS recovery
FROM m
"""

GEO_STATUS_TABLE_SQL = CLEAN_CASES_SQL + """
SELECT department, municipality, status,
       CAST(sum(is_active) AS BIGINT) AS active, CAST(sum(is_recovered) AS BIGINT) AS recovered,
       CAST(sum(is_deceased) AS BIGINT) AS deceased, CAST(count(*) AS BIGINT) AS total
FROM cases GROUP BY 1, 2, 3
"""

_COHORTS = """,
co AS (SELECT 'ALL' AS cohort, sex, age FROM cases
       UNION ALL SELECT 'DIED', sex, age FROM cases WHERE died_on IS NOT NULL
       UNION ALL SELECT 'RECOVERED', sex, age FROM cases WHERE recovered_on IS NOT NULL
       UNION ALL SELECT 'ACTIVE', sex, age FROM cases
                 WHERE died_on IS NULL AND recovered_on IS NULL)"""

AGE_SEX_PYRAMID_SQL = CLEAN_CASES_SQL + _COHORTS + """
SELECT cohort, sex, age, CAST(count(*) AS BIGINT) AS n,
       CAST(CASE WHEN sex = 'M' THEN -count(*) ELSE count(*) END AS BIGINT) AS signed_n,
       format('{:,}', count(*)) AS label
FROM co GROUP BY 1, 2, 3
"""

COHORT_PROFILE_SQL = CLEAN_CASES_SQL + _COHORTS + """,
g AS (SELECT cohort, sex, count(*) AS n, avg(age) AS mean_age FROM co GROUP BY 1, 2),
f AS (SELECT cohort, sex, age, count(*) AS k FROM co WHERE age IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT cohort, sex, age FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort, sex ORDER BY k DESC, age) AS rn FROM f)
      WHERE rn = 1)
SELECT g.cohort, g.sex, CAST(g.n AS BIGINT) AS n,
       CAST(round_even(100.0 * g.n / sum(g.n) OVER (PARTITION BY g.cohort), 1) AS DOUBLE) AS share,
       g.mean_age, CAST(m.age AS INT) AS modal_age
FROM g LEFT JOIN m ON g.cohort = m.cohort AND g.sex IS NOT DISTINCT FROM m.sex
"""

CARE_LOCATION_SHARE_SQL = CLEAN_CASES_SQL + """,
k AS (SELECT care_location, count(*) AS n FROM cases
      WHERE care_location IN ('CASA', 'HOSPITAL', 'HOSPITAL UCI') GROUP BY 1)
SELECT care_location, CAST(n AS BIGINT) AS n,
       CAST(round_even(100.0 * n / sum(n) OVER (), 1) AS DOUBLE) AS share
FROM k
"""

RECOVERY_TYPE_SHARE_SQL = CLEAN_CASES_SQL + """,
k AS (SELECT recovery_type, count(*) AS n FROM cases WHERE recovery_type IS NOT NULL GROUP BY 1)
SELECT recovery_type, CAST(n AS BIGINT) AS n,
       CAST(round_even(100.0 * n / sum(n) OVER (), 1) AS DOUBLE) AS share
FROM k
"""

DAILY_AGE_BAND_COUNTS_SQL = CLEAN_CASES_SQL + """,
b AS (SELECT diagnosed_on AS date,
             CASE WHEN age >= 100 THEN 'age_100_plus' WHEN age >= 80 THEN 'age_80_99'
                  WHEN age >= 60 THEN 'age_60_79' WHEN age >= 40 THEN 'age_40_59'
                  WHEN age >= 20 THEN 'age_20_39' WHEN age >= 0 THEN 'age_0_19' END AS band
      FROM cases WHERE diagnosed_on IS NOT NULL)
SELECT date,
       CAST(sum(CASE WHEN band = 'age_0_19' THEN 1 END) AS BIGINT) AS age_0_19,
       CAST(sum(CASE WHEN band = 'age_20_39' THEN 1 END) AS BIGINT) AS age_20_39,
       CAST(sum(CASE WHEN band = 'age_40_59' THEN 1 END) AS BIGINT) AS age_40_59,
       CAST(sum(CASE WHEN band = 'age_60_79' THEN 1 END) AS BIGINT) AS age_60_79,
       CAST(sum(CASE WHEN band = 'age_80_99' THEN 1 END) AS BIGINT) AS age_80_99,
       CAST(sum(CASE WHEN band = 'age_100_plus' THEN 1 END) AS BIGINT) AS age_100_plus
FROM b GROUP BY 1
"""

DAILY_SEX_COUNTS_SQL = CLEAN_CASES_SQL + """
SELECT diagnosed_on AS date,
       CAST(sum(CASE WHEN sex = 'F' THEN 1 END) AS BIGINT) AS sex_f,
       CAST(sum(CASE WHEN sex = 'M' THEN 1 END) AS BIGINT) AS sex_m,
       CAST(sum(CASE WHEN sex IS NULL OR sex NOT IN ('F', 'M') THEN 1 END) AS BIGINT) AS sex_unknown
FROM cases WHERE diagnosed_on IS NOT NULL GROUP BY 1
"""
