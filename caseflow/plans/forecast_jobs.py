"""Forecasting jobs over the exported daily series and the regional case panel.

Series are keyed by ``series_key`` (or by department for the regional
panel); the target is the first value column. Features per day are the
first six value columns standardised per series; a sample is a window of
three consecutive days, labelled with the target 30 (or 75) rows later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators import forecast as fc
from caseflow.operators.profile import inverse_scale
from caseflow.operators.trend import fit_trend, forecast_trend, trend_samples
from caseflow.plans.feature_jobs import series_export_typed
from caseflow.plans.linelist_jobs import regional_calendar_panel
from caseflow.runtime import checkpoint_dir
from caseflow.sources import tables

KEY = "series_key"
VALUES = ("v1", "v2", "v3", "v4", "v5", "v6")
TARGET = "v1"
N_PAST, HORIZON, LONG_HORIZON = 3, 30, 75
ROUNDS, SEED = 100, 0
OVERLAY_START = "2020-06-01"
VALIDATION_SHARE = 0.2
ONNX_MODEL_CONF = "spark.caseflow.forecast.onnx_model"


def series_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed series rows, exact repeats once, numbered per series in date order."""
    rows = series_export_typed(spark, base_dir).where(F.col("date").isNotNull()).dropDuplicates()
    return fc.number_rows(rows, [KEY])


def _samples(rows: DataFrame, by, cols, target, horizon, logs: bool = False) -> DataFrame:
    scaled = fc.standardise(fc.log_scale(rows, cols) if logs else rows, by, list(cols))
    z = [f"z_{c}" for c in cols]
    checkpoint_dir(rows.sparkSession)
    return fc.add_windows(scaled, by, z, f"z_{target}", N_PAST, horizon) \
        .where(F.col("full")).checkpoint()


def supervised_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled samples of every series: three days of six values and the target 30 rows on."""
    rows = series_rows(spark, base_dir)
    win = fc.add_windows(rows, [KEY], VALUES, TARGET, N_PAST, HORIZON)
    return win.where(F.col("full") & F.col("label").isNotNull()).select(
        KEY, F.col("date").alias("anchor_date"), "window", "label")


def future_dates(spark: SparkSession, base_dir: str, periods: int = LONG_HORIZON,
                 include_last: bool = False) -> DataFrame:
    """The forecast calendar of each series after its last observed day."""
    rows = series_rows(spark, base_dir)
    return fc.future_calendar(rows, [KEY], "date", periods, include_last) \
        .select(KEY, "step", "date")


def _unscale(col: str = "prediction", target: str = TARGET):
    return inverse_scale(F.col(col), F.col(f"centre_{target}"), F.col(f"scale_{target}"))


def _count(col: str = "prediction", target: str = TARGET):
    """A standardised value on the log scale as a count."""
    return fc.count_from_log(_unscale(col, target))


def forecast_loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation MAE of the direct forecaster after each boosting round."""
    samples = _samples(series_rows(spark, base_dir), [KEY], VALUES, TARGET, HORIZON) \
        .where(F.col("label").isNotNull())
    w = Window.partitionBy(KEY).orderBy("date")
    whole = Window.partitionBy(KEY)
    ranked = samples.withColumns({"k": F.row_number().over(w) - 1,
                                  "m": F.count(F.lit(1)).over(whole)})
    is_train = F.col("k") < F.floor(F.lit(1 - VALIDATION_SHARE) * F.col("m"))
    train, valid = ranked.where(is_train), ranked.where(~is_train)
    model = fc.fit_direct(train, ROUNDS, seed=SEED)
    curve = fc.loss_curve(model, train, valid)
    return spark.createDataFrame(curve, "round int, train_mae double, validation_mae double")


def _backtest_parts(spark: SparkSession, base_dir: str):
    """Model trained on samples whose label day precedes each series' last 30 days,
    and its predictions for those 30 days, in original units."""
    samples = _samples(series_rows(spark, base_dir), [KEY], VALUES, TARGET, HORIZON, logs=True)
    label_t = F.col("t") + HORIZON
    train = samples.where(F.col("label").isNotNull() & (label_t < F.col("n") - HORIZON))
    model = fc.fit_direct(train, ROUNDS, seed=SEED)
    return samples, model


def series_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: MAE over its last 30 days of a forecaster trained before them.

    Each day is forecast from the three-day window ending 30 rows earlier and
    the series' level and growth where its training days end.
    """
    rows = series_rows(spark, base_dir)
    samples = _trend_samples(rows)
    ends = rows.where((F.col("t") == F.col("n") - HORIZON - 1) & (F.col("n") >= 2 * HORIZON + N_PAST)) \
        .select(KEY, F.col("date").alias("origin"))
    own = rows.groupBy(KEY).agg(F.max(F.when(F.col("t") < F.col("n") - HORIZON, F.col("date"))).alias("_last"))
    known = samples.join(own, KEY).where(F.col("label_date") <= F.col("_last")).drop("_last")
    held = forecast_trend(fit_trend(known), samples.join(ends, [KEY, "origin"]))
    return held.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_eval"),
                                 F.avg(F.abs(F.col("forecast") - F.expm1("label"))).alias("mae"))


def _trend_samples(rows: DataFrame) -> DataFrame:
    checkpoint_dir(rows.sparkSession)
    return trend_samples(rows, [KEY], TARGET, HORIZON).checkpoint()


def forecast_by_origin(spark: SparkSession, base_dir: str, first: str = "2020-08-31") -> DataFrame:
    """Errors of 30-day forecasts made anew at each month's end, per series.

    A month's last day is an origin of a series that has 63 rows up to it and 30
    after it. Every origin has a model of its own, trained on what all series
    showed up to that day. ``naive_mae`` is the error of carrying the origin's
    own count forward.
    """
    days = series_export_typed(spark, base_dir).dropDuplicates().where(
        F.col("date").isNotNull() & F.col(TARGET).isNotNull())
    samples = _trend_samples(days)
    origins = fc.number_rows(days, [KEY]).where(
        (F.col("date") == F.last_day("date")) & (F.col("date") >= F.lit(first).cast("date"))
        & (F.col("t") + 1 >= 2 * HORIZON + N_PAST) & (F.col("t") + HORIZON < F.col("n"))) \
        .select(KEY, F.col("date").alias("origin"), (F.col("t") + 1).cast("long").alias("n_train"),
                F.col(TARGET).cast("double").alias("_last"))
    asked = samples.join(origins, [KEY, "origin"]).checkpoint()
    scored = []
    for row in origins.select("origin").distinct().orderBy("origin").collect():
        model = fit_trend(samples.where(F.col("label_date") <= F.lit(row.origin)))
        scored.append(forecast_trend(model, asked.where(F.col("origin") == F.lit(row.origin))))
    every = reduce(DataFrame.unionByName, scored) if scored else asked.withColumn("forecast", F.lit(0.0))
    actual = F.expm1("label")
    return every.groupBy(KEY, "origin", "n_train").agg(
        F.avg(F.abs(F.col("forecast") - actual)).alias("mae"),
        F.avg(F.abs(F.col("_last") - actual)).alias("naive_mae"))


def reference_aligned_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifted dating (last 30 labelled windows, anchor + 59 days) beside forward dating
    (last 30 unlabelled windows, anchor + 30 days), in original units."""
    samples, model = _backtest_parts(spark, base_dir)
    shifted = samples.where(F.col("label").isNotNull()
                            & (F.col("t") >= F.col("n") - 2 * HORIZON)) \
        .withColumns({"alignment": F.lit("shifted"),
                      "out_date": F.date_add("date", 2 * HORIZON - 1)})
    forward = samples.where(F.col("t") >= F.col("n") - HORIZON) \
        .withColumns({"alignment": F.lit("forward"), "out_date": F.date_add("date", HORIZON)})
    scored = fc.predict_direct(model, shifted.unionByName(forward))
    return scored.select(KEY, "alignment", F.col("out_date").alias("date"),
                         _count().alias("prediction"))


def _export_parts(spark: SparkSession, base_dir: str):
    samples = _samples(series_rows(spark, base_dir), [KEY], VALUES, TARGET, LONG_HORIZON, logs=True)
    model = fc.fit_direct(samples.where(F.col("label").isNotNull()), ROUNDS, seed=SEED)
    return samples, model


def _forecasts(samples: DataFrame, model, horizon: int, key=KEY) -> DataFrame:
    ahead = samples.where(F.col("t") >= F.col("n") - horizon)
    scored = fc.predict_direct(model, ahead)
    return scored.select(key, F.date_add("date", horizon).alias("date"),
                         _count().alias("forecast"))


def series_forecast_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit on all days and write 75-day forecasts per series as CSV."""
    samples, model = _export_parts(spark, base_dir)
    out = _forecasts(samples, model, LONG_HORIZON)
    return tables.write_and_reload_delimited(out, tables.job_output_path(spark, base_dir, "series_forecast"))


def forecast_error(spark: SparkSession, base_dir: str, start: str = "2021-03-16",
                   end: str = "2021-05-29") -> DataFrame:
    """Mean absolute error of each series' published forecast against the figures known since.

    A forecast counts if the same series has a figure for the same day.
    """
    known = tables.read_series_actuals(spark, base_dir).where(
        F.col("value").isNotNull() & F.col("date").between(F.lit(start).cast("date"),
                                                           F.lit(end).cast("date")))
    return series_forecast_export(spark, base_dir).join(known, [KEY, "date"]).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("mae"))


def forecast_overlay(spark: SparkSession, base_dir: str, start: str = OVERLAY_START) -> DataFrame:
    """Actual, fitted and forecast values of each series from ``start``, with the origin."""
    samples, model = _export_parts(spark, base_dir)
    forecast = _forecasts(samples, model, LONG_HORIZON) \
        .select(KEY, F.lit("forecast").alias("kind"), "date", F.col("forecast").alias("value"))
    history = samples.where(F.col("label").isNotNull())
    fitted = fc.predict_direct(model, history).select(
        KEY, F.lit("fitted").alias("kind"), F.date_add("date", LONG_HORIZON).alias("date"),
        _count().alias("value"))
    actual = series_rows(spark, base_dir).select(KEY, F.lit("actual").alias("kind"), "date",
                                                 F.col(TARGET).alias("value"))
    allrows = actual.unionByName(fitted).unionByName(forecast) \
        .where(F.col("date") >= F.lit(start).cast("date"))
    origin = forecast.groupBy(KEY).agg(F.min("date").alias("origin"))
    return allrows.join(origin, KEY, "left").select(KEY, "kind", "date", "value", "origin")


def external_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every series' latest and historical windows with a caller's sequence model.

    The model is an ONNX file named by ``spark.caseflow.forecast.onnx_model``,
    taking standardised windows of shape (3, 6) and returning the
    standardised target 30 days ahead. Without one, the persistence model
    (the window's last target value) stands in. Predictions are returned in
    original units, dated anchor + 30 days.
    """
    samples = _samples(series_rows(spark, base_dir), [KEY], VALUES, TARGET, HORIZON)
    path = spark.conf.get(ONNX_MODEL_CONF, None)
    make = fc.onnx_model(spark, path) if path else fc.persistence(0)
    scored = fc.score_windows(samples, make, N_PAST, len(VALUES))
    return scored.select(KEY, F.col("date").alias("anchor_date"),
                         F.date_add("date", HORIZON).alias("date"), _unscale().alias("prediction"))


REGIONAL_VALUES = ("cases", "recoveries", "deaths")


def regional_case_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cases per department 30 days past the panel, from one model over all departments."""
    panel = fc.number_rows(regional_calendar_panel(spark, base_dir), ["department"])
    samples = _samples(panel, ["department"], REGIONAL_VALUES, "cases", HORIZON, logs=True)
    model = fc.fit_direct(samples.where(F.col("label").isNotNull()), ROUNDS, seed=SEED)
    ahead = samples.where(F.col("t") >= F.col("n") - HORIZON)
    scored = fc.predict_direct(model, ahead)
    return scored.select("department", F.date_add("date", HORIZON).alias("date"),
                         _count("prediction", "cases").alias("forecast"))
