"""Regression and validation operators: brute-force neighbours, fold sizes,
planted-signal learners, and the row-level jobs against SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from caseflow.operators import validation as vd
from caseflow.plans import modelling_jobs as jobs
from caseflow.plans import modelling_sql as sql
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,query", [(jobs.time_split, sql.TIME_SPLIT_SQL),
                                       (jobs.contiguous_folds, sql.CONTIGUOUS_FOLDS_SQL)])
def test_rows_match_sql(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), query, small_dir)


def test_fold_sizes(spark):
    df = spark.range(147).withColumnRenamed("id", "d")
    sizes = sorted((r.fold, r.n) for r in vd.contiguous_folds(df, "d", 10)
                   .groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect())
    assert [n for _, n in sizes] == [15] * 7 + [14] * 3


def planted(n=200, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.uniform(-1, 1, size=(n, 4))
    y = 10 * X[:, 0] + 3 * (X[:, 1] > 0) + rng.normal(scale=0.3, size=n)
    return X, y


def in_bins(X):
    """Each column cut into 32 bins of equal size, as the jobs do in Spark."""
    cuts = np.quantile(X, np.arange(1, 32) / 32, axis=0)
    return (X[:, None] >= cuts).sum(axis=1)


def test_regression_metrics_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [("a", float(y), float(y + e)) for y, e in zip(rng.normal(10, 3, 30), rng.normal(0, 1, 30))]
    # A group with constant labels, whose R squared is undefined, and a null prediction.
    rows += [("flat", 4.0, 5.0), ("flat", 4.0, 3.0), ("flat", 4.0, None)]
    df = spark.createDataFrame(rows, "model string, label double, prediction double")
    got = {r.model: (r.mae, r.r2) for r in vd.regression_metrics(df, by=["model"]).collect()}
    y = np.array([r[1] for r in rows if r[0] == "a"])
    p = np.array([r[2] for r in rows if r[0] == "a"])
    assert abs(got["a"][0] - np.mean(np.abs(y - p))) < 1e-9
    assert abs(got["a"][1] - (1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))) < 1e-9
    assert got["flat"][0] == 1.0 and got["flat"][1] is None


def test_model_metrics_agree_with_comparison(spark, small_dir):
    comparison = jobs.model_comparison(spark, small_dir).collect()
    metrics = {r.model: r for r in jobs.model_metrics(spark, small_dir).collect()}
    assert set(metrics) == {r.model for r in comparison}
    for model, m in metrics.items():
        part = [r for r in comparison if r.model == model]
        y = np.array([r.label for r in part], float)
        p = np.array([r.prediction for r in part], float)
        assert abs(m.mae - part[0].mae) < 1e-9
        assert abs(m.r2 - (1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))) < 1e-9


def test_top_candidates_keep_ties(spark):
    # Made-up fold scores: b and c tie for second place, e is last.
    scores = spark.createDataFrame(
        [("a", 0.9), ("a", 0.7), ("b", 0.5), ("b", 0.7), ("c", 0.6), ("c", 0.6),
         ("d", 0.1), ("d", 0.3), ("e", None), ("e", -1.0)],
        "params string, score double")
    ranked = vd.rank_candidates(scores)
    got = sorted((r.params, r.rank) for r in vd.top_candidates(ranked, 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    full = {r.params: r for r in ranked.collect()}
    assert abs(full["b"].std_score - np.std([0.5, 0.7])) < 1e-12
    assert full["e"].rank == 5


def test_refits_predict_every_test_day_within_the_labels(spark, small_dir):
    days = jobs.regression_rows(spark, small_dir).collect()
    labels = [r.label for r in days if r.split == "train"]
    test = {r.date: r.label for r in days if r.split == "test"}
    rows = jobs.best_candidate_refit(spark, small_dir).collect()
    for search in ("forest", "adaboost", "boosting"):
        part = [r for r in rows if r.search == search]
        assert {r.date: r.label for r in part} == test and len(part) == len(test)
        assert len({r.params for r in part}) == 1
        assert part[0].mae == pytest.approx(np.mean([abs(r.prediction - r.label) for r in part]))
        if search != "boosting":
            assert all(min(labels) <= r.prediction <= max(labels) for r in part)


def test_copies_of_the_mobility_table_change_no_prediction(spark, small_dir, tmp_path):
    for name in ("case_reports", "indicators", "mobility"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "mobility":
            rows = rows.unionByName(rows.withColumn("country_code", F.lit("XX")))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.adaboost_regression(spark, str(tmp_path)).orderBy("date").collect()
    want = jobs.adaboost_regression(spark, small_dir).orderBy("date").collect()
    assert [r.date for r in got] == [r.date for r in want]
    assert [r.prediction for r in got] == pytest.approx([r.prediction for r in want])
