"""Forecast windows, dating and scoring; the streaming reports; the sketches."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from caseflow.plans import forecast_jobs as jobs
from caseflow.plans import forecast_sql as sql
from caseflow.streaming import panels
from tests.conftest import assert_same_rows

START = dt.date(2020, 3, 7)


@pytest.mark.parametrize("job,query", [(jobs.supervised_windows, sql.SUPERVISED_WINDOWS_SQL),
                                       (jobs.future_dates, sql.FUTURE_DATES_SQL)])
def test_series_jobs_match_sql(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


def test_streaming_reports_match_batch(spark, odd_dir):
    assert_same_rows(panels.streaming_daily_panel(spark, odd_dir),
                     sql.STREAMING_DAILY_PANEL_SQL, odd_dir)
    assert_same_rows(panels.streaming_department_status(spark, odd_dir),
                     sql.STREAMING_DEPARTMENT_STATUS_SQL, odd_dir)


def test_forecasts_are_dated_counts(spark, small_dir):
    out = jobs.regional_case_forecast(spark, small_dir).groupBy("department").agg(
        F.count_distinct("date").alias("days"), F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first"), F.min("forecast").alias("low"), F.max("forecast").alias("high"))
    for r in out.collect():
        assert (r.days, r.n, str(r["first"])) == (30, 30, "2021-03-01")
        assert r.low >= 0 and np.isfinite(r.high)


def test_backtest_scores_thirty_days_of_each_long_series(spark, small_dir):
    sizes = jobs.series_rows(spark, small_dir).groupBy(jobs.KEY).count().where("count >= 63").count()
    scores = jobs.series_forecast_backtest(spark, small_dir).collect()
    assert len(scores) == sizes
    assert all(r.n_eval == 30 and np.isfinite(r.mae) for r in scores)


def test_backtest_is_no_worse_than_the_last_value(spark, medium_dir):
    rows = jobs.series_rows(spark, medium_dir)
    last = rows.where("t = n - 31").select(jobs.KEY, F.col(jobs.TARGET).alias("last"))
    plain = rows.where("t >= n - 30").join(last, jobs.KEY).groupBy(jobs.KEY).agg(
        F.avg(F.abs(F.col(jobs.TARGET) - F.col("last"))).alias("plain"))
    both = jobs.series_forecast_backtest(spark, medium_dir).join(plain, jobs.KEY).collect()
    assert both and [r[jobs.KEY] for r in both if r.mae > r.plain] == []


def test_forecasts_by_origin(spark, odd_dir, monkeypatch):
    scores = jobs.forecast_by_origin(spark, odd_dir)
    rows = [tuple(r) for r in scores.collect()]
    assert sum(r[3] for r in rows) < sum(r[4] for r in rows) and all(np.isfinite(r[3]) for r in rows)
    assert_same_rows(scores.drop("mae"), sql.FORECAST_ORIGINS_SQL, odd_dir)
    # The same series, with every figure after November made up: earlier forecasts must not change.
    typed = jobs.series_export_typed(spark, odd_dir)
    cut = F.lit("2020-11-30").cast("date")
    monkeypatch.setattr(jobs, "series_export_typed", lambda *_: typed.withColumn(
        "v1", F.when(F.col("date") > cut, F.lit(7)).otherwise(F.col("v1"))))
    again = {tuple(r)[:2]: r.mae for r in jobs.forecast_by_origin(spark, odd_dir).collect()}
    early = [r for r in rows if r[1] <= dt.date(2020, 10, 31)]
    assert early and all(again[r[:2]] == pytest.approx(r[3]) for r in early)


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Protocol-buffer fields: numbers as they are, all others behind their length."""
    out = b""
    for number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        out += varint(number << 3) + varint(value) if isinstance(value, int) \
            else varint(number << 3 | 2) + varint(len(value)) + value
    return out


def mean_model() -> bytes:
    """A small ONNX model, made up for the test: the mean of each window of 3 days and 6 values."""
    def tensor(name: str, *sizes: int) -> bytes:
        shape = message((1, message((2, "n"))), *[(1, message((1, n))) for n in sizes])
        return message((1, name), (2, message((1, message((1, 1), (2, shape))))))
    keep = message((1, "keepdims"), (3, 0), (20, 2))
    axes = message((1, "axes"), (8, 1), (8, 2), (20, 7))
    node = message((1, "x"), (2, "y"), (4, "ReduceMean"), (5, axes), (5, keep))
    graph = message((1, node), (2, "g"), (11, tensor("x", 3, 6)), (12, tensor("y")))
    return message((1, 7), (7, graph), (8, message((2, 13))))
