"""Neighbour, density and component jobs against brute-force SQL and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import density as dn
from caseflow.operators import neighbours as nb
from caseflow.operators import pca
from caseflow.plans import geometry_jobs as jobs
from caseflow.plans import geometry_sql as sql
from caseflow.plans.feature_jobs import FEATURES
from tests.conftest import assert_same_rows

CASES = [
    (jobs.radius_distance_join, sql.RADIUS_DISTANCE_JOIN_SQL),
    (jobs.nearest_neighbour_graph, sql.NEAREST_NEIGHBOUR_GRAPH_SQL),
    (jobs.neighbour_distance_curve, sql.NEIGHBOUR_DISTANCE_CURVE_SQL),
    (jobs.density_outliers, sql.DENSITY_OUTLIERS_SQL),
    (jobs.dbscan_labels, sql.DBSCAN_LABELS_SQL),
    (jobs.dbscan_radius_sweep, sql.DBSCAN_RADIUS_SWEEP_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_brute_force_sql(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), query, small_dir)


@pytest.mark.parametrize("job,query", CASES[:3], ids=[j.__name__ for j, _ in CASES[:3]])
def test_matches_brute_force_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


def line_points(spark, xs):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double")
    return nb.points(df, "id", ["x"], ["x"])


def test_dbscan_on_a_line(spark):
    pts = line_points(spark, [0, 1, 2, 10, 11, 12, 50])
    rows = {r.id: (r.cluster, r.is_core) for r in dn.dbscan(pts, 1.0, 3).collect()}
    assert rows == {0: (1, False), 1: (1, True), 2: (1, False), 3: (4, False),
                    4: (4, True), 5: (4, False), 6: (-1, False)}
    outliers = {r.id for r in dn.density_outliers(pts, 1.0, 3).collect() if r.is_outlier}
    assert outliers == {6}


@pytest.mark.parametrize("min_points", [1, 3, 5])
def test_sweep_equals_one_clustering_per_radius(spark, min_points):
    rng = np.random.default_rng(4)
    pts = line_points(spark, [float(x) for x in rng.integers(0, 60, 50)] + [200.0, 201.0])
    for r in dn.dbscan_sweep(pts, [0.5, 1.0, 3.0], min_points).collect():
        labels = dn.dbscan(pts, r.eps, min_points).collect()
        if min_points > 1:
            assert r.n_clusters == len({x.cluster for x in labels} - {-1}), r
            assert r.n_noise == sum(x.cluster == -1 for x in labels), r
        else:
            assert r.n_noise == 0


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1) if i != 99], "a long, b long")
    comps = {r.node: r.component for r in dn.connected_components(edges).collect()}
    assert all(comps[i] == 0 for i in range(100)) and all(comps[i] == 100 for i in range(100, n))


def test_knn_breaks_ties_by_smaller_id_and_matches_brute_force(spark):
    xs = [0, 1, -1, 2, -2, 5, 5, 9, 20, 20.5]
    pts = line_points(spark, xs)
    got = {(r.src, r.rank): (r.dst, r.distance)
           for r in nb.knn_pairs(pts, pts, 3, "id", exclude_same="id").collect()}
    for i, x in enumerate(xs):
        order = sorted((abs(x - y), j) for j, y in enumerate(xs) if j != i)[:3]
        for rank, (d, j) in enumerate(order, start=1):
            assert got[(i, rank)] == (j, d)


@pytest.mark.parametrize("exclude", ["id", "fold", None])
def test_neighbours_in_a_crowd_and_far_from_it(spark, exclude):
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(0, 0.01, (400, 3)), rng.normal(0, 5, (150, 3)), [[900, 0, 0], [0, -700, 3]],
                   np.zeros((40, 3))])
    rows = [(i, i % 5, *map(float, v)) for i, v in enumerate(x)]
    pts = nb.points(spark.createDataFrame(rows, "id long, fold int, a double, b double, c double"),
                    "id", ["a", "b", "c"], ["a", "b"], extra=["fold"])
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    keep = {"id": ~np.eye(len(x), dtype=bool), None: np.ones_like(far, dtype=bool),
            "fold": np.subtract.outer(np.arange(len(x)), np.arange(len(x))) % 5 != 0}[exclude]
    want = np.sort(np.where(keep, far, np.inf), axis=1)[:, :4]
    got = np.full((len(x), 4), np.nan)
    for r in nb.knn_pairs(pts, pts, 4, "id", exclude_same=exclude).collect():
        got[r.src, r.rank - 1] = r.distance
        assert keep[r.src, r.dst] and abs(far[r.src, r.dst] - r.distance) < 1e-9
    assert np.allclose(got, want)
    assert nb.knn_pairs(pts, pts.limit(0), 4, "id").count() == 0


def test_components_match_numpy(spark, small_dir):
    days = jobs.scaled_days(spark, small_dir)
    comps = jobs.fitted_components(days)
    x = np.array([[r[c] for c in FEATURES] for r in days.orderBy("date").collect()])
    centred = x - x.mean(axis=0)
    cov = np.cov(centred, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert np.allclose(comps.ratios, vals / vals.sum(), atol=1e-9)
    for j in range(4):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(comps.loadings[:, j], v, atol=1e-6)
    scores = np.array([[r.pc_1, r.pc_2, r.pc_3, r.pc_4]
                       for r in comps.scores(days, ["date"], 4).orderBy("date").collect()])
    assert np.allclose(scores, centred @ comps.loadings[:, :4], atol=1e-9)
    table = jobs.pca_loadings(spark, small_dir)
    sums = table.groupBy("component").agg(F.sum(F.col("loading") ** 2).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums) and table.count() == 88


@pytest.mark.parametrize("radius", [2 * jobs.EPS, 0.5])
def test_approximate_neighbours_are_complete_and_mostly_exact(spark, small_dir, radius):
    days = jobs.scaled_days(spark, small_dir).orderBy("date").collect()
    X = np.array([[r[f] for f in FEATURES] for r in days], float)
    full = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(full, np.inf)
    furthest = {r.date: d for r, d in zip(days, np.sort(full, axis=1)[:, jobs.NEIGHBOURS - 1])}
    rows = jobs.approximate_neighbours(spark, small_dir, radius=radius).collect()
    assert len(rows) == len({(r.src, r.dst) for r in rows}) == jobs.NEIGHBOURS * len(days)
    recall = sum(r.distance <= furthest[r.src] + 1e-9 for r in rows) / len(rows)
    assert recall >= 0.9, recall


def test_approximate_neighbours_are_true_distances(spark, small_dir):
    days = jobs.scaled_days(spark, small_dir).orderBy("date").collect()
    X = np.array([[r[f] for f in FEATURES] for r in days], float)
    index = {r.date: i for i, r in enumerate(days)}
    full = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(full, np.inf)
    rows = jobs.approximate_neighbours(spark, small_dir).collect()
    assert rows
    by_src = {}
    for r in rows:
        i, j = index[r.src], index[r.dst]
        assert i != j
        assert abs(r.distance - full[i, j]) < 1e-9
        assert r.distance <= 2 * jobs.EPS + 1e-9
        by_src.setdefault(i, []).append(r)
    for i, part in by_src.items():
        ranks = sorted(r.rank for r in part)
        assert ranks == list(range(1, len(part) + 1)) and len(part) <= jobs.NEIGHBOURS
        ordered = sorted(part, key=lambda r: r.rank)
        assert all(a.distance <= b.distance for a, b in zip(ordered, ordered[1:]))
        assert ordered[0].distance >= full[i].min() - 1e-9
