"""caseflow: Spark jobs that turn a large line list of cases with lifecycle
dates into daily, cumulative, regional and demographic reports, feature
tables, density outliers, tuned regressions and dated forecasts."""

__version__ = "0.1.0"
