"""Brute-force reference SQL for the neighbour and density jobs.

Distances are computed between every pair of days (the day table is small
enough for DuckDB to do so), and clusters come from a recursive closure over
core-to-core edges, so the SQL shares no method with the grid joins
and star rounds of the jobs.
"""

from caseflow.plans.feature_sql import FILLED_CTE, _MODEL_FEATURES
from caseflow.plans.linelist_sql import CLEAN_CASES_SQL

SCALED_DAYS_CTE = CLEAN_CASES_SQL + FILLED_CTE + """,
mf AS (SELECT date, """ + ", ".join(
    f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in _MODEL_FEATURES) + """ FROM ffill),
long AS (SELECT date, feature, x FROM (
  SELECT date, unnest([""" + ", ".join(f"'{c}'" for c in _MODEL_FEATURES) + """]) AS feature,
         unnest([""" + ", ".join(_MODEL_FEATURES) + """]) AS x FROM mf)),
st AS (SELECT feature, quantile_cont(x, 0.5) AS med,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM long GROUP BY 1),
scaled AS (SELECT long.date, long.feature,
                  (long.x - st.med) / CASE WHEN st.iqr = 0 THEN 1 ELSE st.iqr END AS v
           FROM long JOIN st ON long.feature = st.feature),
ranks AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS BIGINT) AS id FROM mf),
dist AS (SELECT a.date AS src, b.date AS dst, sqrt(sum((a.v - b.v) * (a.v - b.v))) AS distance
         FROM scaled a JOIN scaled b ON a.feature = b.feature AND a.date <> b.date
         GROUP BY 1, 2)"""

RADIUS_DISTANCE_JOIN_SQL = SCALED_DAYS_CTE + """
SELECT src, dst, distance FROM dist WHERE distance <= 3.0
"""

_KNN = """,
knn AS (SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS INT)
                 AS rank, dst, distance FROM dist QUALIFY rank <= 3)"""

NEAREST_NEIGHBOUR_GRAPH_SQL = SCALED_DAYS_CTE + _KNN + """
SELECT src, rank, dst, distance FROM knn
"""

NEIGHBOUR_DISTANCE_CURVE_SQL = SCALED_DAYS_CTE + _KNN + """
SELECT CAST(row_number() OVER (ORDER BY distance) - 1 AS BIGINT) AS position, distance FROM knn
"""

_CORES = """,
edges AS (SELECT r1.id AS src, r2.id AS dst FROM dist
          JOIN ranks r1 ON dist.src = r1.date JOIN ranks r2 ON dist.dst = r2.date
          WHERE distance <= 3.0),
core AS (SELECT src AS id FROM edges GROUP BY 1 HAVING count(*) + 1 >= 3)"""

DENSITY_OUTLIERS_SQL = SCALED_DAYS_CTE + _CORES + """,
covered AS (SELECT id FROM core UNION SELECT e.src FROM edges e JOIN core c ON e.dst = c.id),
flags AS (SELECT r.date, c.id IS NULL AS is_outlier FROM ranks r LEFT JOIN covered c ON r.id = c.id)
SELECT date, is_outlier, CAST(count(*) FILTER (WHERE is_outlier) OVER () AS BIGINT) AS n_outliers
FROM flags
"""

_CLUSTERS = """,
ce AS (SELECT e.src, e.dst FROM edges e JOIN core a ON e.src = a.id JOIN core b ON e.dst = b.id),
reach(id, r) AS (SELECT id, id FROM core
                 UNION SELECT reach.id, ce.dst FROM reach JOIN ce ON reach.r = ce.src),
comp AS (SELECT id, min(r) AS label FROM reach GROUP BY 1),
border AS (SELECT e.src AS id, min(comp.label) AS label FROM edges e JOIN comp ON e.dst = comp.id
           WHERE e.src NOT IN (SELECT id FROM core) GROUP BY 1),
labels AS (SELECT r.date, r.id, CAST(coalesce(comp.label, border.label, -1) AS INT) AS cluster,
                  comp.id IS NOT NULL AS is_core
           FROM ranks r LEFT JOIN comp ON r.id = comp.id LEFT JOIN border ON r.id = border.id)"""

DBSCAN_LABELS_SQL = (SCALED_DAYS_CTE + _CORES + _CLUSTERS + """
SELECT date, cluster, is_core FROM labels
""").replace("WITH raw AS", "WITH RECURSIVE raw AS", 1)

DBSCAN_RADIUS_SWEEP_SQL = SCALED_DAYS_CTE.replace("WITH raw AS", "WITH RECURSIVE raw AS", 1) + """,
radii AS (SELECT CAST(k AS DOUBLE) / 10 AS eps FROM range(3, 50) t(k)),
edges AS (SELECT radii.eps, r1.id AS src, r2.id AS dst FROM dist
          JOIN ranks r1 ON dist.src = r1.date JOIN ranks r2 ON dist.dst = r2.date
          JOIN radii ON dist.distance <= radii.eps),
core AS (SELECT eps, src AS id FROM edges GROUP BY 1, 2 HAVING count(*) + 1 >= 3),
ce AS (SELECT e.eps, e.src, e.dst FROM edges e
       JOIN core a ON e.eps = a.eps AND e.src = a.id JOIN core b ON e.eps = b.eps AND e.dst = b.id),
reach(eps, id, r) AS (SELECT eps, id, id FROM core
                      UNION SELECT reach.eps, reach.id, ce.dst FROM reach
                      JOIN ce ON reach.eps = ce.eps AND reach.r = ce.src),
comp AS (SELECT eps, id, min(r) AS label FROM reach GROUP BY 1, 2),
border AS (SELECT e.eps, e.src AS id, min(comp.label) AS label
           FROM edges e JOIN comp ON e.eps = comp.eps AND e.dst = comp.id
           WHERE NOT EXISTS (SELECT 1 FROM core WHERE core.eps = e.eps AND core.id = e.src)
           GROUP BY 1, 2),
labels AS (SELECT radii.eps, r.id, coalesce(comp.label, border.label, -1) AS cluster
           FROM radii CROSS JOIN ranks r
           LEFT JOIN comp ON comp.eps = radii.eps AND comp.id = r.id
           LEFT JOIN border ON border.eps = radii.eps AND border.id = r.id)
SELECT eps, CAST(count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS BIGINT) AS n_clusters,
       CAST(count(*) FILTER (WHERE cluster = -1) AS BIGINT) AS n_noise
FROM labels GROUP BY 1
"""
