"""Line-list checks and the nowcast, against plain loops; output folders; streams of several files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseflow.plans import linelist_jobs, reporting_jobs
from caseflow.plans import reporting_sql as sql
from caseflow.sources import tables
from caseflow.streaming import panels
from tests.conftest import assert_same_rows


def test_quarantine_and_accepted_cases_make_up_the_input(spark, odd_dir):
    aside = reporting_jobs.line_list_quarantine(spark, odd_dir).collect()
    accepted = spark.read.parquet(tables.job_output_path(spark, odd_dir, "cases_accepted"))
    raw = tables.read_case_reports(spark, odd_dir).distinct()
    rows = raw.collect()
    assert accepted.count() + len(aside) == len(rows)
    often = Counter(r.case_id for r in rows)

    def reasons(r) -> tuple[str, ...]:
        early = [name for name, day in (("death", r.died_on), ("recovery", r.recovered_on))
                 if day and r.diagnosed_on and day < r.diagnosed_on]
        return tuple(sorted([f"{name}_before_diagnosis" for name in early]
                            + ["no_diagnosis_date"] * (r.diagnosed_on is None)
                            + ["age_out_of_range"] * (r.age is not None and not 0 <= r.age <= 112)
                            + ["conflicting_reports"] * (often[r.case_id] > 1)))
    assert Counter((r.case_id, tuple(r.reasons)) for r in aside) == Counter(
        (r.case_id, reasons(r)) for r in rows if reasons(r))


def test_rules_are_checked_in_one_shuffle_of_the_line_list(spark, small_dir, capsys):
    reporting_jobs.with_broken_rules(tables.read_case_reports(spark, small_dir)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_nowcast_matches_a_plain_loop(spark, small_dir):
    as_of = dt.date(2021, 2, 28)
    raw = tables.read_case_reports(spark, small_dir)
    count = defaultdict(Counter)
    for r in raw.distinct().collect():
        if r.diagnosed_on and r.diagnosed_on <= as_of and r.reported_on <= as_of:
            count[r.diagnosed_on][max(0, (r.reported_on - r.diagnosed_on).days)] += 1
    last = max(max(c) for c in count.values())
    factor = {}
    for d in range(1, last + 1):
        old = [c for day, c in count.items() if (as_of - day).days >= d]
        low = sum(n for c in old for k, n in c.items() if k < d)
        factor[d] = sum(n for c in old for k, n in c.items() if k <= d) / low if low else 1.0
    result = {r.date: r for r in reporting_jobs.nowcast(raw, "2021-02-28").collect()}
    assert set(result) == set(count)
    for day, c in count.items():
        expected = float(sum(c.values()))
        for d in range((as_of - day).days + 1, last + 1):
            expected *= factor[d]
        assert result[day].reported == sum(c.values())
        assert result[day].expected == pytest.approx(expected, rel=1e-9)


def test_two_inputs_keep_their_own_outputs(spark, small_dir, odd_dir):
    first = linelist_jobs.geo_status_table(spark, small_dir)
    before = first.count()
    linelist_jobs.geo_status_table(spark, odd_dir)
    assert first.count() == before


@pytest.mark.parametrize("files", [1, 4])
def test_streams_lose_no_row(spark, small_dir, tmp_path, files):
    raw = tables.read_case_reports(spark, small_dir)
    path = str(tmp_path / "case_reports.parquet")
    raw.repartition(files).write.parquet(path)
    raw.orderBy("loaded_at").limit(50).write.mode("append").parquet(path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == files + 1
    flows = panels.stream_daily_flows(spark, path, linelist_jobs.REPORT_END, str(tmp_path / "work"),
                                      linelist_jobs.DISTRICT_RECODES)
    batch = linelist_jobs.daily_panel(spark, small_dir)
    assert sorted(map(tuple, panels.panel_from_flows(flows).collect())) == sorted(map(tuple, batch.collect()))
    status = panels.streaming_department_status(spark, str(tmp_path)).agg(F.sum("n")).first()[0]
    assert status == raw.distinct().count()


@pytest.mark.parametrize("job,query", [
    (reporting_jobs.case_outcome_curves, sql.CASE_OUTCOME_CURVES_SQL),
    (reporting_jobs.mobility_lag_correlation, sql.MOBILITY_LAG_CORRELATION_SQL)])
def test_outcomes_and_lags_match_sql(spark, small_dir, odd_dir, job, query):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), query, folder)


def test_outcome_shares_add_up_and_never_fall(spark, small_dir):
    rows = reporting_jobs.case_outcome_curves(spark, small_dir).orderBy("age_band", "day").collect()
    for r in rows:
        assert r.died_share + r.recovered_share + r.open_share == pytest.approx(1, abs=1e-9)
    for a, b in zip(rows, rows[1:]):
        if a.age_band == b.age_band:
            assert b.day == a.day + 1
            assert a.died_share <= b.died_share and a.recovered_share <= b.recovered_share
