"""Feature-table jobs against reference SQL, plus the laws of fill and scaling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import features as ft
from caseflow.operators import profile as pf
from caseflow.plans import feature_jobs as jobs
from caseflow.plans import feature_sql as sql
from caseflow.plans import geometry_jobs as gj
from tests.conftest import assert_same_rows

CASES = [
    (jobs.indicators_typed, sql.INDICATORS_TYPED_SQL),
    (jobs.mobility_typed, sql.MOBILITY_TYPED_SQL),
    (jobs.series_export_typed, sql.SERIES_EXPORT_TYPED_SQL),
    (jobs.daily_feature_table, sql.DAILY_FEATURE_TABLE_SQL),
    (jobs.forward_filled_features, sql.FORWARD_FILLED_FEATURES_SQL),
    (jobs.null_profile, sql.NULL_PROFILE_SQL),
    (jobs.feature_long_form, sql.FEATURE_LONG_FORM_SQL),
    (jobs.feature_summary, sql.FEATURE_SUMMARY_SQL),
    (jobs.table_extent, sql.TABLE_EXTENT_SQL),
    (jobs.feature_correlations, sql.FEATURE_CORRELATIONS_SQL),
    (jobs.robust_scaled_features, sql.ROBUST_SCALED_FEATURES_SQL),
    (jobs.standard_scaled_series, sql.STANDARD_SCALED_SERIES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


def test_feature_table_on_small_scale(spark, small_dir):
    assert_same_rows(jobs.daily_feature_table(spark, small_dir), sql.DAILY_FEATURE_TABLE_SQL,
                     small_dir)


def test_national_mobility_rows_of_a_day_merge_into_one(spark, small_dir):
    cases = jobs.clean_cases(spark, small_dir)
    indicators = jobs.indicators_typed(spark, small_dir)
    parks, transit = ft.MOBILITY_MEASURES[2:4]
    rows = spark.createDataFrame(
        [(None, "2020-05-01", -3.0, None), (None, "2020-05-01", None, 4.0), (None, "2020-05-01", -8.0, 1.0),
         ("BRISAS", "2020-05-01", 50.0, 50.0), (None, "2020-05-02", 2.0, None)],
        f"region string, date string, {parks} double, {transit} double").withColumns(
            {"date": F.to_date("date")} | {m: F.lit(None).cast("double") for m in ft.MOBILITY_MEASURES
                                           if m not in (parks, transit)})
    table = ft.daily_feature_table(cases, indicators, rows, "2020-05-01", "2020-05-03")
    got = table.select(F.dayofmonth("date"), parks, transit).collect()
    assert sorted(map(tuple, got)) == [(1, -3.0, 4.0), (2, 2.0, None), (3, None, None)]


def test_forward_fill_example_and_idempotence(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, None), (2, 1.0), (3, nan), (4, None), (5, 4.0)],
                               "d int, x double")
    once = ft.forward_fill(df, ["x"], order="d")
    assert [r.x for r in once.orderBy("d").collect()] == [None, 1.0, 1.0, 1.0, 4.0]
    twice = ft.forward_fill(once, ["x"], order="d")
    assert once.orderBy("d").collect() == twice.orderBy("d").collect()


def test_describe_and_scalers_on_known_values(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])],
                               "d int, x double")
    row = pf.describe(df, ["x"]).collect()[0]
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    assert abs(row.std - 4.082483) < 1e-6
    scaled = [r.scaled for r in pf.robust_scale(df, ["d"], ["x"]).orderBy("d").collect()]
    assert [round(v, 9) for v in scaled] == [round(v, 9) for v in [-0.5, -1 / 6, 1 / 6, 2.5]]
    std = pf.standard_scale(df, ["d"], ["x"]).orderBy("d").collect()
    assert std[0].centre == 4.0 and abs(std[0].scale - 3.535534) < 1e-6
    back = [pf.inverse_scale(r.value, r.centre, r.scale) for r in std]
    assert [round(v, 9) for v in back] == [1.0, 2.0, 3.0, 10.0]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 2.0), (2, 2.0, 5.0, 4.0), (3, 3.0, 5.0, 7.0)],
                               "d int, a double, b double, c double")
    rows = {(r.row_var, r.col_var): r.corr
            for r in pf.correlations(df, ["a", "b", "c"]).collect()}
    assert set(rows) == {("b", "a"), ("c", "a"), ("c", "b")}
    assert rows[("b", "a")] is None and rows[("c", "b")] is None
    assert abs(rows[("c", "a")] - 0.9933992677987828) < 1e-12


def test_correlation_uses_rows_where_both_present(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 2.0, None), (2, 2.0, 4.1, 1.0), (3, 3.0, None, 2.0), (4, 4.0, 8.3, None),
         (5, 6.0, 11.0, 3.0)],
        "d int, a double, b double, c double")
    rows = {(r.row_var, r.col_var): r.corr
            for r in pf.correlations(df, ["a", "b", "c"]).collect()}
    want = {("b", "a"): np.corrcoef([1, 2, 4, 6], [2, 4.1, 8.3, 11])[0, 1],
            ("c", "a"): np.corrcoef([2, 3, 6], [1, 2, 3])[0, 1],
            ("c", "b"): 1.0}
    assert set(rows) == set(want)
    for pair, value in want.items():
        assert abs(rows[pair] - value) < 1e-12, pair


def test_feature_table_has_one_row_per_day_on_odd_tables(spark, odd_dir):
    table = jobs.build_feature_table(spark, odd_dir)
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("date").alias("days"),
                      F.count(F.when(F.col("date").isNull(), 1)).alias("null_days")).first()
    assert stats.n == stats.days and stats.null_days == 0
    points = gj.scaled_days(spark, odd_dir)
    assert points.count() == points.select("date").distinct().count() == stats.days
