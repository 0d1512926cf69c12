"""Delimited files give back what was written to them."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseflow.plans import forecast_jobs as jobs
from caseflow.sources import tables


def test_text_survives_a_delimited_file(spark, tmp_path):
    texts = [" a ", "", None, "two\nlines", "a\r\nb", 'say "hi"', '"', "back\\slash\\", "x,y;z", "\\N", "null", "ñ", "\t"]
    rows = [(i, t, 0.5 * i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, first string, x double, last string")
    for sep in (",", ";"):
        back = tables.write_and_reload_delimited(df, f"{tmp_path}/{ord(sep)}", sep)
        assert sorted(map(tuple, back.collect())) == rows


def test_forecast_errors_match_a_plain_loop(spark, small_dir, monkeypatch):
    typed = jobs.series_export_typed(spark, small_dir)
    known = tables.read_series_actuals(spark, small_dir)
    odd = {"ALTAMIRA": " altamira ", "BRISAS": "brisas\nnorte"}

    def renamed(df):
        new = F.create_map(*[F.lit(x) for pair in odd.items() for x in pair])[F.col("series_key")]
        return df.where(F.col("series_key").isin(*odd, "FRONTERA")) \
            .withColumn("series_key", F.coalesce(new, "series_key"))
    monkeypatch.setattr(jobs, "series_export_typed", lambda *_: renamed(typed))
    monkeypatch.setattr(tables, "read_series_actuals", lambda *_: renamed(known))
    monkeypatch.setattr(jobs, "ROUNDS", 3)
    errors = {r.series_key: (r.n_days, r.mae) for r in jobs.forecast_error(spark, small_dir).collect()}
    path = tables.job_output_path(spark, small_dir, "series_forecast")
    rows = spark.read.csv(path, header=True, multiLine=True, inferSchema=True, escape='"').collect()
    forecast = {(r.series_key, str(r.date)[:10]): r.forecast for r in rows}
    assert len(forecast) == 3 * 75
    found: dict[str, list[float]] = {}
    for r in renamed(known).collect():
        if r.value is not None and "2021-03-16" <= str(r.date) <= "2021-05-29" \
                and (r.series_key, str(r.date)) in forecast:
            found.setdefault(r.series_key, []).append(abs(forecast[r.series_key, str(r.date)] - r.value))
    assert set(found) == set(odd.values()) == set(errors)
    for key, parts in found.items():
        assert errors[key][0] == len(parts) and abs(errors[key][1] - sum(parts) / len(parts)) < 1e-6
