"""Line-list jobs against reference SQL over the small and the odd tables."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseflow.operators import linelist as ll
from caseflow.operators import reports as rp
from caseflow.plans import linelist_jobs as jobs
from caseflow.plans import linelist_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (jobs.line_list_ingest, sql.LINE_LIST_INGEST_SQL),
    (jobs.daily_panel, sql.DAILY_PANEL_SQL),
    (jobs.daily_flow, sql.DAILY_FLOW_SQL),
    (jobs.daily_flow_by_department, sql.DAILY_FLOW_BY_DEPARTMENT_SQL),
    (jobs.active_series, sql.ACTIVE_SERIES_SQL),
    (jobs.active_series_by_department, sql.ACTIVE_SERIES_BY_DEPARTMENT_SQL),
    (jobs.cumulative_panel, sql.CUMULATIVE_PANEL_SQL),
    (jobs.cumulative_panel_by_department, sql.CUMULATIVE_PANEL_BY_DEPARTMENT_SQL),
    (jobs.regional_panel, sql.REGIONAL_PANEL_SQL),
    (jobs.regional_calendar_panel, sql.REGIONAL_CALENDAR_PANEL_SQL),
    (jobs.tier_panel, sql.TIER_PANEL_SQL),
    (jobs.monthly_rates, sql.MONTHLY_RATES_SQL),
    (jobs.department_monthly_rates, sql.DEPARTMENT_MONTHLY_RATES_SQL),
    (jobs.geo_status_table, sql.GEO_STATUS_TABLE_SQL),
    (jobs.age_sex_pyramid, sql.AGE_SEX_PYRAMID_SQL),
    (jobs.cohort_profile, sql.COHORT_PROFILE_SQL),
    (jobs.care_location_share, sql.CARE_LOCATION_SHARE_SQL),
    (jobs.recovery_type_share, sql.RECOVERY_TYPE_SHARE_SQL),
    (jobs.daily_age_band_counts, sql.DAILY_AGE_BAND_COUNTS_SQL),
    (jobs.daily_sex_counts, sql.DAILY_SEX_COUNTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


@pytest.mark.parametrize("job,query", CASES[:4], ids=[j.__name__ for j, _ in CASES[:4]])
def test_matches_sql_on_small_scale(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), query, small_dir)


def test_calendar_panel_keeps_every_department_seen(spark):
    d = dt.date
    # Made-up cases: A has events, B only a case without dates, C only a case
    # after the end, and one case has no department.
    rows = [(1, "A", d(2020, 3, 2), None, None), (2, "A", d(2020, 3, 3), d(2020, 3, 4), None),
            (3, "B", None, None, None), (4, "C", d(2020, 3, 9), None, None),
            (5, None, d(2020, 3, 3), None, d(2020, 3, 4))]
    raw = spark.createDataFrame(rows, "case_id long, department string, diagnosed_on date, "
                                      "recovered_on date, died_on date")
    raw = raw.select("*", F.lit(40).alias("age"), *[F.lit(None).cast("string").alias(c) for c in
                                                     ll.TEXT_COLUMNS if c != "department"])
    cases = ll.clean_line_list(raw)
    got = {(r.department, r.date): (r.cases, r.recoveries, r.deaths)
           for r in rp.calendar_panel(cases, "2020-03-02", "2020-03-05", ["department"]).collect()}
    days = [d(2020, 3, i) for i in range(2, 6)]
    assert set(got) == {(k, day) for k in ("A", "B", "C", None) for day in days}
    assert got[("A", d(2020, 3, 2))] == (1, 0, 0) and got[("A", d(2020, 3, 4))] == (0, 1, 0)
    assert got[(None, d(2020, 3, 4))] == (0, 0, 1)
    assert all(got[("B", day)] == (0, 0, 0) and got[("C", day)] == (0, 0, 0) for day in days)


def test_flows_whole_under_a_hot_department(spark):
    # Made-up line list: department HOT holds about 40% of the cases, and a
    # fifth of all rows are exact repeats that must count once.
    rng = np.random.default_rng(11)
    n = 20000
    base = dt.date(2020, 3, 1)
    depts = np.where(rng.random(n) < 0.4, "HOT", rng.choice(["A", "B", "C", "D", "E"], n))
    diag = [base + dt.timedelta(days=int(x)) for x in rng.integers(0, 60, n)]
    rec = [dd + dt.timedelta(days=14) if r < 0.7 else None for dd, r in zip(diag, rng.random(n))]
    died = [dd + dt.timedelta(days=9) if r < 0.05 else None for dd, r in zip(diag, rng.random(n))]
    pdf = pd.DataFrame({"case_id": np.arange(n), "department": depts, "diagnosed_on": diag,
                        "recovered_on": rec, "died_on": died})
    pdf = pd.concat([pdf, pdf.sample(frac=0.2, random_state=1)], ignore_index=True)
    raw = spark.createDataFrame(pdf, "case_id long, department string, diagnosed_on date, "
                                     "recovered_on date, died_on date").repartition(16)
    raw = raw.select("*", F.lit(30).alias("age"), *[F.lit(None).cast("string").alias(c) for c in
                                                    ll.TEXT_COLUMNS if c != "department"])
    got = {(r.department, r.kind, r.date): r.n
           for r in ll.daily_flows(ll.clean_line_list(raw), ["department"]).collect()}
    once = pdf.drop_duplicates()
    want = {}
    for _, r in once.iterrows():
        key = (r.department, "CASES", r.diagnosed_on)
        want[key] = want.get(key, 0) + 1
        if r.recovered_on is not None and not pd.isna(r.recovered_on):
            key = (r.department, "RECOVERIES", r.recovered_on)
            want[key] = want.get(key, 0) + (0 if (r.died_on is not None and not pd.isna(r.died_on)) else 1)
        if r.died_on is not None and not pd.isna(r.died_on):
            key = (r.department, "DEATHS", r.died_on)
            want[key] = want.get(key, 0) + 1
    assert got == want
    assert sum(v for (dep, kind, _), v in got.items() if kind == "CASES") == n


def test_reports_that_differ_only_in_where_a_value_is_missing_both_count(spark):
    # Made-up reports of one case: a copy, and the same word in another column.
    rows = spark.createDataFrame([(1, "A", None), (1, "A", None), (1, None, "A"), (2, "A", None)],
                                 "case_id long, sex string, condition string")
    assert sorted(map(str, ll.distinct_reports(rows).collect())) == sorted(map(str, rows.distinct().collect()))
    assert sorted(r.copy for r in ll.number_copies(rows).select("copy").collect()) == [1, 1, 1, 2]


def test_repeats_are_dropped_after_shuffling_only_the_columns_in_use(spark, small_dir, capsys):
    jobs.daily_panel(spark, small_dir).explain()
    plan = capsys.readouterr().out
    below = plan.partition("Exchange hashpartitioning(case_id")[2]
    assert re.search(r"Project \[case_id#\w+, diagnosed_on#\w+, died_on#\w+, recovered_on#\w+, xxhash64", below)
    assert "Aggregate" not in below
