"""Whole modelling and component jobs: what must hold whatever the learner finds."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F
from caseflow.plans import feature_jobs, forecast_jobs, geometry_jobs
from caseflow.plans import modelling_jobs as jobs


@pytest.mark.parametrize("job", [jobs.tree_regression, jobs.forest_regression, jobs.knn_regression],
                         ids=lambda j: j.__name__)
def test_predictions_stay_within_the_training_labels(spark, small_dir, job):
    split = jobs.time_split(spark, small_dir).count()
    rows = job(spark, small_dir).collect()
    labels = [r.new_cases for r in feature_jobs.daily_feature_table(spark, small_dir)
              .where("date <= '2020-07-31'").collect()]
    days = {r.date for r in rows}
    assert len(days) == len(rows) == 212 and split > 212
    assert (min(days), max(days)) == (dt.date(2020, 8, 1), dt.date(2021, 2, 28))
    for column in {"prediction", "uniform", "weighted"} & set(rows[0].asDict()):
        assert all(min(labels) <= r[column] <= max(labels) for r in rows)


def test_importances_are_shares_in_order(spark, small_dir):
    rows = sorted(jobs.feature_importance(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 23))
    assert sum(r.importance for r in rows) == pytest.approx(1) and min(r.importance for r in rows) >= 0
    assert rows == sorted(rows, key=lambda r: (-r.importance, r.feature))


def test_best_neighbour_count_is_the_smallest_of_the_best(spark, small_dir):
    rows = jobs.knn_k_sweep(spark, small_dir).collect()
    assert len(rows) == 198
    for weighting in {r.weighting for r in rows}:
        own = [r for r in rows if r.weighting == weighting]
        assert [r.k for r in own if r.is_best] == [min(own, key=lambda r: (r.mae, r.k)).k]


def test_component_reports_agree(spark, small_dir):
    scores = {r.date: r for r in geometry_jobs.component_scores_export(spark, small_dir).collect()}
    labels = geometry_jobs.component_scatter_labels(spark, small_dir).collect()
    assert {r.date: r.label for r in labels} == {day: f"{day:%d}" for day in scores}
    assert all(r.pc_1 == pytest.approx(scores[r.date].pc_1) for r in labels)
    report = geometry_jobs.density_outlier_report(spark, small_dir).collect()
    assert {r.date for r in report} == set(scores)
    assert all(r.is_outlier == (r.cluster == -1) and not (r.is_core and r.is_outlier) for r in report)
    shares = geometry_jobs.pca_explained_variance(spark, small_dir).orderBy("component").collect()
    assert len(shares) == 22 and shares[-1].cumulative == pytest.approx(1)
    assert all(a.ratio >= b.ratio for a, b in zip(shares, shares[1:]))


def test_overlay_holds_actual_values_and_dated_forecasts(spark, small_dir):
    overlay = forecast_jobs.forecast_overlay(spark, small_dir).cache()
    known = forecast_jobs.series_rows(spark, small_dir).where("date >= '2020-06-01'")
    actual = overlay.where("kind = 'actual'")
    assert actual.count() == known.count() > 0
    assert actual.select("series_key", "date", F.col("value").cast("double")).exceptAll(
        known.select("series_key", "date", F.col("v1").cast("double"))).isEmpty()
    rows = overlay.where("kind = 'forecast'").groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"),
        F.min("origin").alias("origin")).collect()
    assert all(r.n == 75 and r.first == r.origin and (r.last - r.first).days == 74 for r in rows)
