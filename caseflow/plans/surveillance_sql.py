"""Reference SQL for the surveillance jobs, for DuckDB over the raw tables."""

from caseflow.plans.linelist_sql import CLEAN_CASES_SQL, REGIONAL_CALENDAR_PANEL_SQL

DAILY_LOAD_AUDIT_SQL = """
WITH a AS (SELECT *, CAST(epoch_us(loaded_at) // 86400000000 AS INT) AS day FROM case_reports),
u AS (SELECT DISTINCT * FROM a),
f AS (SELECT case_id, min(day) AS first_day FROM a GROUP BY 1),
cal AS (SELECT unnest(range(min(day), max(day) + 1)) AS day FROM a),
l AS (SELECT day, count(*) AS n FROM a GROUP BY 1),
s AS (SELECT day, count(*) AS n,
             count(DISTINCT CASE WHEN day = first_day THEN case_id END) AS new_cases,
             count(DISTINCT CASE WHEN day > first_day THEN case_id END) AS revised_cases,
             median(DATE '1970-01-01' + day - diagnosed_on) AS median_delay,
             min(diagnosed_on) AS oldest_diagnosis
      FROM u JOIN f USING (case_id) GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(cal.day AS INT) AS load_day, coalesce(l.n, 0) AS rows_loaded,
       coalesce(l.n - s.n, 0) AS repeats, coalesce(new_cases, 0) AS new_cases,
       coalesce(revised_cases, 0) AS revised_cases, median_delay, oldest_diagnosis
FROM cal LEFT JOIN l ON cal.day = l.day LEFT JOIN s ON cal.day = s.day
"""

REPRODUCTION_NUMBER_SQL = "WITH panel AS (" + REGIONAL_CALENDAR_PANEL_SQL + """),
raw AS (SELECT CAST(unnest(range(1, 21)) AS INT) AS s),
w AS (SELECT s, s * exp(-s / 2.4) / (SELECT sum(s * exp(-s / 2.4)) FROM raw) AS w FROM raw),
p AS (SELECT a.department, a.date, any_value(a.cases) AS cases, coalesce(sum(w.w * b.cases), 0) AS pressure
      FROM panel a CROSS JOIN w
      LEFT JOIN panel b ON a.department IS NOT DISTINCT FROM b.department AND b.date = a.date - w.s
      GROUP BY 1, 2),
k AS (SELECT a.department, a.date, CAST(sum(b.cases) AS BIGINT) AS cases_7d, sum(b.pressure) AS pressure
      FROM p a JOIN p b ON a.department IS NOT DISTINCT FROM b.department
                       AND b.date BETWEEN a.date - 6 AND a.date
      WHERE a.date >= DATE '2020-03-08' GROUP BY 1, 2),
r AS (SELECT department, date, cases_7d, CASE WHEN pressure > 0 THEN cases_7d / pressure END AS r FROM k)
SELECT *, CASE WHEN cases_7d > 0 THEN r * exp(-1.96 / sqrt(cases_7d)) END AS low,
       CASE WHEN cases_7d > 0 THEN r * exp(1.96 / sqrt(cases_7d)) END AS high
FROM r
"""

MUNICIPALITY_OUTBREAK_ALERTS_SQL = CLEAN_CASES_SQL + """,
n7 AS (SELECT department, municipality, diagnosed_on AS date, count(*) AS cases FROM cases
      WHERE department IS NOT NULL AND municipality IS NOT NULL
        AND diagnosed_on BETWEEN DATE '2020-03-02' AND DATE '2021-02-28' GROUP BY 1, 2, 3),
busy AS (SELECT * FROM n7 WHERE cases >= 5 AND date >= DATE '2020-03-11'),
past AS (SELECT b.*, coalesce(n7.cases, 0) AS before
         FROM (SELECT *, CAST(unnest(range(3, 10)) AS INT) AS ago FROM busy) b
         LEFT JOIN n7 ON b.department = n7.department AND b.municipality = n7.municipality
                     AND n7.date = b.date - b.ago),
e AS (SELECT department, municipality, date, cases, avg(before) AS expected,
             stddev_samp(before) AS deviation
      FROM past GROUP BY 1, 2, 3, 4)
SELECT * FROM e WHERE cases > expected + 3 * deviation + 1e-9
"""

AGE_ADJUSTED_FATALITY_SQL = CLEAN_CASES_SQL + """,
b AS (SELECT department, sex, is_deceased,
             CASE WHEN age >= 100 THEN 100 WHEN age >= 80 THEN 80 WHEN age >= 60 THEN 60
                  WHEN age >= 40 THEN 40 WHEN age >= 20 THEN 20 WHEN age >= 0 THEN 0 END AS band
      FROM cases),
g AS (SELECT *, avg(is_deceased) OVER (PARTITION BY band, sex) AS fatality FROM b),
d AS (SELECT department, count(*) AS cases, CAST(sum(is_deceased) AS BIGINT) AS deaths,
             sum(fatality) AS expected, sum(is_deceased) + 1.0 AS h
      FROM g GROUP BY 1)
SELECT department, cases, deaths, expected, CASE WHEN expected > 0 THEN deaths / expected END AS ratio,
       CASE WHEN expected > 0 AND deaths = 0 THEN 0.0
            WHEN expected > 0
            THEN deaths * pow(1 - 1 / (9.0 * deaths) - 1.96 / (3 * sqrt(deaths)), 3) / expected END AS low,
       CASE WHEN expected > 0
            THEN h * pow(1 - 1 / (9 * h) + 1.96 / (3 * sqrt(h)), 3) / expected END AS high
FROM d
"""

COUNTRY_EPIDEMIC_CURVES_SQL = """
WITH t AS (SELECT *, CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS date FROM indicators),
m AS (SELECT location_code, date, max(total_cases) AS total, max(new_cases) AS c, max(new_deaths) AS d,
             max(new_tests) AS n FROM t WHERE date IS NOT NULL GROUP BY 1, 2),
z AS (SELECT location_code, min(CASE WHEN total_cases >= 100 THEN date END) AS day0,
             nullif(max(population), 0) AS people FROM t WHERE date IS NOT NULL GROUP BY 1)
SELECT a.location_code, a.date, CAST(a.date - day0 AS INT) AS epidemic_day,
       100000 * avg(b.c) / any_value(people) AS cases_per_100k,
       100000 * avg(b.d) / any_value(people) AS deaths_per_100k,
       sum(CASE WHEN b.n IS NOT NULL THEN b.c END)
         / nullif(sum(CASE WHEN b.c IS NOT NULL THEN b.n END), 0) AS positivity
FROM m a JOIN z ON a.location_code = z.location_code AND a.date >= day0
JOIN m b ON a.location_code = b.location_code AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2, 3
"""

SIMILAR_PAST_WAVES_SQL = "WITH panel AS (" + REGIONAL_CALENDAR_PANEL_SQL + """),
p AS (SELECT department, date, CAST(cases AS HUGEINT) AS c FROM panel WHERE department IS NOT NULL),
s AS (SELECT a.department, a.date, CAST(sum(b.c) AS HUGEINT) AS total
      FROM p a JOIN p b ON a.department = b.department AND b.date BETWEEN a.date AND a.date + 27
      GROUP BY 1, 2 HAVING sum(b.c) > 0),
t AS (SELECT max(date) AS last FROM p),
d AS (SELECT n.department, m.department AS match_department, m.date AS match_start, n.total AS a, m.total AS b,
             CAST(sum(abs(x.c * m.total - y.c * n.total)) AS HUGEINT) AS apart
      FROM t JOIN s n ON n.date = last - 27 JOIN s m ON m.date <= last - 57
      JOIN p x ON x.department = n.department AND x.date >= n.date
      JOIN p y ON y.department = m.department AND y.date = m.date + CAST(x.date - n.date AS INT)
      GROUP BY ALL),
k AS (SELECT *, apart * 1000000000000000000 // b AS close FROM d),
best AS (SELECT * FROM k QUALIFY row_number() OVER (
         PARTITION BY department, match_department ORDER BY close, match_start) = 1)
SELECT department, match_department,
       CAST(row_number() OVER (PARTITION BY department ORDER BY close, match_department) AS INT) AS rank,
       match_start, apart / b / a AS distance,
       (SELECT list(CAST(c * a AS DOUBLE) / b ORDER BY date) FROM p
        WHERE p.department = match_department AND date BETWEEN match_start + 28 AND match_start + 57) AS next_days
FROM best
"""
